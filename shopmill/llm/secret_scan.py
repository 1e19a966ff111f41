"""Secret detection and redaction using only Spark column expressions.

Known secret formats are matched by regex. Unknown formats are detected by entropy: a window slides
over every long run of a character class, and the run is flagged if its maximum Shannon entropy
reaches a threshold, unless it matches the allow-list. All processing is row-local, so no shuffle
is needed.
"""

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.common.columns import let, prefix_scan
from shopmill.llm.common.corpus import select_texts, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that requires at least `min_length` characters in capture group `group`."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags `alphabet` runs if a `window` reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is roughly two or more standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)

# Known false positives of entropy detection.
ALLOW_LIST = (
    # Numbers and uppercase names.
    r"\A(?:[0-9/_+-]+|[A-Z/_+-]+)\z",
    # Words and word-based identifiers, paths and slugs.
    r"\A(?:[A-Z]{0,5}+[a-z]{2,}+|[/_+-]v?[0-9]++|[/_+-])++[0-9]{0,4}\z",
    # UUIDs and checksums with an algorithm prefix.
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"\Asha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i:example|placeholder|changeme|abcdefgh|12345678)",
)

REDACTED = "[REDACTED]"

# Entropy is summed in fixed point (1 / SCALE bits) to avoid drift as the window slides.
SCALE = 1 << 20


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of `value` and `end` (in code points)."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, prefix_scan(lengths, operator.add)).otherwise(
            F.array()
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a `char_class` run, in bits per character.

    A window of w characters with character counts c has entropy log2(w) - sum(c log2 c) / w.
    Each step changes two counts by one, so the sum is updated with two table lookups.
    """
    window = char_class.window
    terms = [
        round(SCALE * count * math.log2(count or 1)) for count in range(window + 2)
    ]
    deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def build_state(counts: Column, current_sum: Column, min_sum: Column) -> Column:
        sums = current_sum.cast("bigint").alias("current"), min_sum.cast(
            "bigint"
        ).alias("lowest")
        return F.struct(counts.alias("counts"), *sums)

    def find_min_window_sum(symbols: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[index]
            outgoing = F.get(symbols, index - window)
            decrement = F.when(index >= window, deltas[counts[outgoing] - 1]).otherwise(
                0
            )
            increment = deltas[
                counts[incoming] - incoming.eqNullSafe(outgoing).cast("int")
            ]
            updated_counts = F.transform(
                counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            min_sum = F.when(index >= window, F.least(acc["lowest"], acc["current"]))
            return build_state(
                updated_counts, acc["current"] + increment - decrement, min_sum
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        indices = F.sequence(F.lit(0), F.size(symbols) - 1)
        return F.aggregate(
            indices,
            initial_state,
            advance_window,
            lambda acc: F.least(acc["lowest"], acc["current"]),
        )

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(F.split(run, ""), lambda char: F.instr(alphabet, char) - 1)
    return math.log2(window) - let(symbols, find_min_window_sum) / (SCALE * window)


def _find_pattern_matches(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(captured) >= rule.min_length

    return F.filter(_find_matches(text, rule.pattern), meets_min_length)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    char_regex = f"[{re.escape(char_class.alphabet)}]"
    for char_range in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        char_regex = char_regex.replace(char_range, f"{char_range[0]}-{char_range[-1]}")
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def is_likely_secret(match: Column) -> Column:
        is_high_entropy = (
            max_window_entropy(match["value"], char_class) >= char_class.min_bits
        )
        return ~match["value"].rlike(allow_regex) & is_high_entropy

    return F.filter(
        _find_matches(text, f"(?<!{char_regex}){char_regex}{{{char_class.window},}}"),
        is_likely_secret,
    )


def _to_spans(matches: Column, kind: str, rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match["end"] - F.length(match["value"])).alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return secret spans as structs of `start`, `end` (exclusive, in code points) and `kind`.

    Spans are sorted by start, then by rule order, and spans of different kinds may overlap. The
    allow-list only suppresses entropy matches, never pattern matches.
    """
    detections = [(_find_pattern_matches(text, rule), rule.kind) for rule in patterns]
    detections += [
        (_find_high_entropy_runs(text, char_class, allow_list), char_class.kind)
        for char_class in char_classes
    ]
    spans = [
        _to_spans(matches, kind, rank)
        for rank, (matches, kind) in enumerate(detections)
    ]
    return F.transform(
        F.sort_array(F.concat(*spans)), lambda span: span.dropFields("rank")
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return `doc_id` and secret `spans` for each input row. Null or empty text has no spans."""
    spans = find_secret_spans(F.col("text"), allow_list=allow_list)
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping spans with one `marker`. `spans` must be non-empty."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            fragment = F.concat(slice_text(prev_end, span["start"]), F.lit(marker))
            return F.when(span["start"] >= prev_end, fragment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    # Slicing a character array is O(length), whereas a substring is O(offset + length).
    return let(
        F.split(text, ""),
        lambda chars: let(
            prefix_scan(spans["end"], F.greatest),
            lambda ends: rebuild_text(chars, ends),
        ),
    )


def redact_secrets(
    docs: DataFrame, marker: str = REDACTED, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return `docs` with every secret in `text` replaced by `marker`. Null text stays null."""

    def redact_text(spans: Column) -> Column:
        text = F.col("text")
        return F.when(F.size(spans) > 0, _replace_spans(text, spans, marker)).otherwise(
            text
        )

    return docs.withColumn(
        "text",
        let(find_secret_spans(text_or_empty(), allow_list=allow_list), redact_text),
    )
