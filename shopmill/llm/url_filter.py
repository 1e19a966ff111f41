"""Allow or block URLs using explicit rules and a learned tree of path templates.

Each host's paths form a tree. Numeric, id-like and rare segments are replaced with wildcards.
Sibling branches are merged when their block rates do not differ significantly. Each path from the
root is then a template such as `/tag/*/<n>.html`, and a template is blocked when the smoothed
block rate of its labelled pages is high enough. Everything uses the DataFrame API. To avoid skew,
hosts are only processed with map-side aggregation or salted joins.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.common.skew import salted_left_join, with_group_aggregates
from shopmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
RARE_BRANCH, MERGED_BRANCH = "*", "<alike>"

# Placeholders for variable path parts, in order: UUIDs or long hexadecimal ids, then numbers.
PATH_PLACEHOLDERS = (
    (
        r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])\p{XDigit}{8}[0-9A-Fa-f-]*(?![0-9A-Za-z])",
        "<id>",
    ),
    ("[0-9]+", "<n>"),
)

# Keywords common in the URLs of gambling, drug-selling and adult sites.
SPAM_WORDS = (
    *("bet", "betting", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("cialis", "pill", "viagra"),
    *("escort", "porn", "xxx"),
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates."""

    # Maximum tree depth. The last level treats the remainder of a longer path as one branch.
    levels: int = 4
    # Branches with fewer pages are collapsed into the wildcard.
    min_pages: int = 3
    # Merge a labelled branch if its block rate is within this many standard errors of its siblings.
    merge_within: float = 1.96
    # Additive smoothing: the pseudocount added to each template's blocked and allowed counts.
    smoothing: float = 1.0
    min_purity: float = 0.8


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the `name` and `verdict` of the longest matching rule; ties go to the earlier rule."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _contains_word(url: Column, words: Sequence[str]) -> Column:
    """Check `url` for a whole-word match of `words` or their plurals; null if `words` is empty."""
    if not words:
        return F.lit(None).cast("boolean")
    return url.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})s?(?!\p{{L}})"
    )


def _normalize_path(path: Column) -> Column:
    for pattern, placeholder in PATH_PLACEHOLDERS:
        path = F.regexp_replace(path, pattern, placeholder)
    return path


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Compare a branch with its siblings using a two-proportion z-test; false without labels."""
    n_labelled = F.col("branch_labelled")
    n_blocked = F.col("branch_blocked")
    n_sibling_labelled = F.col("parent_labelled") - n_labelled
    rate_diff = F.try_divide(n_blocked, n_labelled) - F.try_divide(
        F.col("parent_blocked") - n_blocked, n_sibling_labelled
    )
    pooled_rate = F.try_divide("parent_blocked", "parent_labelled")
    variance = pooled_rate * (1 - pooled_rate)
    std_error = F.sqrt(
        F.try_divide(variance, n_labelled) + F.try_divide(variance, n_sibling_labelled)
    )
    has_enough_labels = F.least(n_labelled, n_sibling_labelled) >= settings.min_pages
    return has_enough_labels & (F.abs(rate_diff) <= settings.merge_within * std_error)


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append one segment to the `template` of each normalized path that reaches depth `level`."""
    with_branch = shapes.withColumn("branch", F.get("segments", level))
    active_shapes = with_branch.where(F.col("branch").isNotNull())
    parent_keys = ["host", "template"]
    for prefix, keys in (("branch", [*parent_keys, "branch"]), ("parent", parent_keys)):
        sums = {
            f"{prefix}_{count_col}": F.sum(count_col)
            for count_col in ("pages", "labelled", "blocked")
        }
        active_shapes = with_group_aggregates(active_shapes, keys, ["shape"], **sums)
    next_segment = (
        F.when(F.col("branch_pages") < settings.min_pages, RARE_BRANCH)
        .when(_is_similar_to_siblings(settings), MERGED_BRANCH)
        .otherwise(F.col("branch"))
    )
    extended = active_shapes.withColumn(
        "template", F.concat_ws("/", "template", next_segment)
    ).select(shapes.columns)
    return materialize(
        extended.union(with_branch.where(F.col("branch").isNull()).drop("branch"))
    )


def learn_path_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template` and its `purity` (smoothed block rate) for each `host` and `shape`.

    `pages` must have `host`, `shape` (the normalized path) and a `blocked` label (null if unknown).
    """
    shape_counts = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("blocked").alias("labelled"),
        F.count_if("blocked").alias("blocked"),
    )
    initial_cols = {
        "segments": F.split("shape", "/", settings.levels + 1),
        "template": F.lit(""),
    }
    shapes = materialize(shape_counts.withColumns(initial_cols))
    for level in range(1, shapes.agg(F.max(F.size("segments"))).first()[0] or 0):
        shapes = _extend_templates(shapes, level, settings)
    purity = F.try_divide(
        F.sum("blocked") + settings.smoothing,
        F.sum("labelled") + 2 * settings.smoothing,
    )
    scored = with_group_aggregates(
        shapes, ["host", "template"], ["shape"], purity=purity
    )
    return scored.select("host", "shape", "template", "purity")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked: Column | None = None,
    spam_words: Sequence[str] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each page.

    The longest matching rule sets the verdict. If none matches, `rule` is null and the verdict
    comes from the page's template. Training labels come from the boolean `blocked` where provided
    and not null, then from the rule verdicts, then from whether the host or path contains one of
    `spam_words`. Keywords are only weak labels: a single article about a casino is still allowed,
    and a harmless-looking URL under a spam template is blocked.

    A URL that is null or lacks `://` gets an empty host and path. Duplicate rows are counted and
    returned individually. No other input columns are read.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        F.lit(blocked).cast("boolean").alias("blocked"),
    ).withColumn("rule", _longest_matching_rule(F.col("host"), F.col("path"), rules))
    has_spam_word = _contains_word(F.concat("host", "path"), spam_words)
    label = F.coalesce("blocked", F.col("rule.verdict") == BLOCK, has_spam_word)
    labelled = parsed.withColumns(
        {"blocked": label, "shape": _normalize_path(F.col("path"))}
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    scored = salted_left_join(
        labelled,
        learn_path_templates(labelled, settings),
        ["host", "shape"],
        ["page_id"],
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
