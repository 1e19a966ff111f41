"""Merkle tree document fingerprints, built entirely from Spark column expressions.

Leaves are paragraphs, internal nodes are sections, and the root represents the whole text. Every
character belongs to exactly one leaf, so equal roots imply equal texts. When roots differ,
traversing the mismatched branches locates the edited paragraphs.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.common.columns import let, prefix_scan, total
from shopmill.llm.common.corpus import select_texts

# A paragraph includes its trailing line breaks. To localize edits in text without line breaks, it
# also ends at the first sentence boundary after 120 characters. If there is none within 360
# characters, as in lists, code and unpunctuated scripts, it ends after the current word.
PARAGRAPH_PATTERN = (
    r"[^\n]{120,360}?(?:[.!?] ++|[。！？]++[ \r\n]*+)"
    r"|[^\n]{360}[^ \n]{0,40}+[ \r\n]*+"
    r"|[^\n]*+\n[\r\n]*+"
    r"|[^\n]++"
)

# A section ends at a blank line, or after one in eight paragraphs, selected by digest. Both
# boundaries are content-defined, so an insertion does not shift boundaries elsewhere.
BLANK_LINE_ENDINGS = ("\n\n", "\n\r\n")
SECTION_BOUNDARY_THRESHOLD = "2"

DIGEST_LENGTH = 64


def _digest(level: str, content: Column) -> Column:
    """Compute SHA-256 with a level prefix for domain separation of leaves and internal nodes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256).alias("digest")


def _build_parent_node(level: str, children: Column, child_field: str) -> Column:
    return let(
        children,
        lambda nodes: F.struct(
            _digest(level, F.array_join(nodes["digest"], "")),
            total(nodes["length"]).alias("length"),
            nodes.alias(child_field),
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def build_leaf(text: Column) -> Column:
        return F.struct(
            _digest("paragraph", text), F.length(text).cast("bigint").alias("length")
        )

    def group_leaves(leaves: Column) -> Column:
        def get_section_end(text: Column, i: Column) -> Column:
            is_boundary = (leaves[i]["digest"] < SECTION_BOUNDARY_THRESHOLD) | (
                i == F.size(leaves) - 1
            )
            for ending in BLANK_LINE_ENDINGS:
                is_boundary |= text.endswith(ending)
            return F.when(is_boundary, i + 1)

        def split_sections(ends: Column) -> Column:
            def build_section(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(ends, i - 1), F.lit(0))
                return _build_parent_node(
                    "section", F.slice(leaves, start + 1, end - start), "paragraphs"
                )

            return F.transform(ends, build_section)

        return let(
            F.filter(F.transform(paragraphs, get_section_end), F.isnotnull),
            split_sections,
        )

    return let(F.transform(paragraphs, build_leaf), group_leaves)


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of `text`. Null is treated as empty and gives a root with no sections.

    Every node has a `digest` and a `length` in code points. The root contains `sections`, and each
    section contains `paragraphs`.
    """
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(PARAGRAPH_PATTERN), 0
    )
    return _build_parent_node("root", let(paragraphs, _build_sections), "sections")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `tree` for each input row; `tree.digest` is the fingerprint."""
    return select_texts(docs).select(
        "doc_id", build_merkle_tree(F.col("text")).alias("tree")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity (0 to 1) of two trees' paragraphs.

    Equal roots short-circuit to 1. Duplicate paragraphs are counted once.
    """

    def get_leaf_keys(root: Column) -> Column:
        # Spark intersects string arrays by hashing, but compares struct arrays pairwise.
        nodes = F.flatten(root["sections"]["paragraphs"])
        return F.array_distinct(
            F.transform(
                nodes,
                lambda leaf: F.concat(leaf["digest"], leaf["length"].cast("string")),
            )
        )

    def sum_lengths(keys: Column) -> Column:
        length_pos = F.lit(DIGEST_LENGTH + 1)
        return total(
            F.transform(keys, lambda key: F.substr(key, length_pos).cast("bigint"))
        )

    def dice_coefficient(pair: Column) -> Column:
        return (
            2
            * sum_lengths(F.array_intersect(pair[0], pair[1]))
            / sum_lengths(F.flatten(pair))
        )

    similarity = let(
        F.array(get_leaf_keys(tree), get_leaf_keys(other)), dice_coefficient
    )
    return F.when(tree["digest"] == other["digest"], 1.0).otherwise(similarity)


def _explode_children(nodes: DataFrame, child_field: str) -> DataFrame:
    """Explode each node into its children, each with its `start` offset in the text."""
    children = F.col("node")[child_field]
    children_with_offsets = F.zip_with(
        children,
        prefix_scan(children["length"], operator.add),
        lambda node, end: F.struct(
            node.alias("node"), (F.col("start") + end - node["length"]).alias("start")
        ),
    )
    return nodes.select("doc_id", F.inline(children_with_offsets))


def _find_unmatched_nodes(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
    other_digests = other_nodes.select("doc_id", "node.digest").distinct()
    keyed = nodes.withColumn("digest", F.col("node.digest"))
    return keyed.join(other_digests, ["doc_id", "digest"], "left_anti").drop("digest")


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of a corpus, given as outputs of `fingerprint_documents`.

    Each row has `doc_id`, `change` and a paragraph's `start` and `end` offsets. Offsets refer to
    the old text for `removed` paragraphs and to the new text for `added` ones. Only mismatched
    roots and sections are expanded. Moved paragraphs are not reported, and null ids never match.
    """
    old, new = (
        trees.select("doc_id", F.col("tree").alias("node"), F.lit(0).alias("start"))
        for trees in (before, after)
    )
    for field in ("sections", "paragraphs"):
        old, new = _explode_children(
            _find_unmatched_nodes(old, new), field
        ), _explode_children(_find_unmatched_nodes(new, old), field)
    removed = _find_unmatched_nodes(old, new).withColumn("change", F.lit("removed"))
    added = _find_unmatched_nodes(new, old).withColumn("change", F.lit("added"))
    end = F.col("start") + F.col("node.length")
    return removed.union(added).select("doc_id", "change", "start", end.alias("end"))
