"""Count item co-occurrences across groups (sessions, visitors, baskets).

Pairs are counted sparsely in the JVM. Items are hashed into blocks, and one task counts all pairs
between two blocks, so item lists are shuffled rather than item pairs. The cost is quadratic in
group size, so two optimizations handle skewed groups, such as a crawler session with 100,000
products, while keeping counts exact:

- Prefix filtering. A pair with minimum support `least` is still generated as a candidate if each
  item skips fewer than `least` groups. Items skip their largest groups, which are then looked up
  only for pairs that could reach their threshold. Small groups are never skipped, because counting
  them is cheaper than a lookup per pair.
- Chunking. Large groups are split into small chunks, whose pairs are distributed across all tasks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.sources.scratch import materialize

ITEMS_PER_CHUNK = 256
NO_SKIP_THRESHOLD = 2**63 - 1


def count_groups_per_item(memberships: DataFrame) -> DataFrame:
    """Count the `groups` each item belongs to, given distinct (`group`, `item`) rows."""
    return memberships.groupBy("item").agg(F.count("*").alias("groups"))


def _count_pairs(members: DataFrame, piece_items: int) -> DataFrame:
    """Count `shared` groups per pair with `id` < `other_id`. Requires group sizes in `length`."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Gives each task about two tiles (block pairs).
    num_blocks = math.isqrt(4 * num_partitions)
    # The chunk count is a multiple of `num_blocks`, so each chunk falls within a single block.
    chunk_id = F.pmod(
        F.xxhash64("id"),
        F.ceil(F.col("length") / (num_blocks * piece_items)) * num_blocks,
    )
    chunks = members.groupBy("group", chunk_id.alias("piece")).agg(
        F.collect_list("id").alias("ids")
    )
    block_ids = F.col("piece") % num_blocks, F.col("other") % num_blocks
    return (
        chunks.join(chunks.toDF("group", "other", "other_ids"), "group")
        .where(F.col("other") <= F.col("piece"))
        .select(
            (F.least(*block_ids) * num_blocks + F.greatest(*block_ids)).alias("tile"),
            "ids",
            "other_ids",
            (F.col("other") == F.col("piece")).alias("within"),
        )
        # Prevent partition coalescing: chunk pairs cost more than their byte size suggests.
        .repartition(num_partitions, "tile")
        .select("tile", F.explode("ids").alias("a"), "other_ids", "within")
        .select("tile", "a", F.explode("other_ids").alias("b"), "within")
        .where(~F.col("within") | (F.col("a") < F.col("b")))
        .groupBy(
            "tile",
            F.least("a", "b").alias("id"),
            F.greatest("a", "b").alias("other_id"),
        )
        .agg(F.count("*").alias("shared"))
        .drop("tile")
    )


def _compute_skip_thresholds(members: DataFrame) -> DataFrame:
    """Return the smallest skipped group size (`skips_from`) and `skipped` count for each `id`."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("length"))
    )
    return (
        members.groupBy("id", "least", "length")
        .count()
        .withColumn("skipped", cumulative_count)
        .where(F.col("skipped") < F.col("least"))
        .groupBy("id")
        .agg(F.min("length").alias("skips_from"), F.max("skipped").alias("skipped"))
    )


def _join_pair_attributes(
    pairs: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Join item `columns` onto both sides of each pair, as `other_<column>` for `other_id`."""
    left_df = items.select("id", *columns)
    right_df = left_df.toDF(*(f"other_{name}" for name in left_df.columns))
    return pairs.join(left_df, "id").join(right_df, "other_id")


def _meets_thresholds(support: Column, least_similarity: float) -> Column:
    """Check whether a pair meets both items' minimum support and the Jaccard threshold."""
    similarity = support / (F.col("groups") + F.col("other_groups") - support)
    return (support >= F.greatest("least", "other_least")) & (
        similarity >= least_similarity
    )


def _add_skipped_groups(
    partial_counts: DataFrame,
    members: DataFrame,
    items: DataFrame,
    least_similarity: float,
) -> DataFrame:
    """Return exact counts for pairs that could meet their thresholds once skipped groups are added.

    Every group missing from a pair's count was skipped by the item with the lower `skips_from`.
    """
    pairs = _join_pair_attributes(
        partial_counts, items, "groups", "least", "skips_from", "skipped"
    )
    has_lower_threshold = F.col("skips_from") <= F.col("other_skips_from")
    skipped_count = F.when(has_lower_threshold, F.col("skipped")).otherwise(
        F.col("other_skipped")
    )
    upper_bound = F.least(F.col("shared") + skipped_count, "groups", "other_groups")
    pair_ids = F.when(has_lower_threshold, F.array("id", "other_id")).otherwise(
        F.array("other_id", "id")
    )
    candidates = materialize(
        pairs.where(_meets_thresholds(upper_bound, least_similarity)).select(
            pair_ids[0].alias("id"), pair_ids[1].alias("other_id"), "shared"
        )
    )
    skipped_matches = (
        candidates.join(members.where(F.col("length") >= F.col("skips_from")), "id")
        .join(
            members.select("group", F.col("id").alias("other_id")),
            ["group", "other_id"],
        )
        .select("id", "other_id", F.lit(1))
    )
    return (
        candidates.union(skipped_matches)
        .groupBy("id", "other_id")
        .agg(F.sum("shared").alias("shared"))
    )


def count_cooccurrences(
    memberships: DataFrame,
    items: DataFrame,
    piece_items: int = ITEMS_PER_CHUNK,
    least_similarity: float = 0.0,
) -> DataFrame:
    """Return the exact `shared` group count for each (`item`, `partner`) pair, in both directions.

    `memberships` holds distinct (`group`, `item`) rows. `items` lists the items to consider with
    their group count (`groups`) and the minimum support for pairs containing them (`least`). Pairs
    must also have a Jaccard similarity of at least `least_similarity`. The result includes each
    side's group count as `item_groups` and `partner_groups`.
    """
    items = materialize(items.withColumn("id", F.monotonically_increasing_id()))
    members = memberships.join(items, "item").select("group", "id", "least")
    group_sizes = materialize(
        members.groupBy("group").agg(F.count("*").alias("length"))
    )
    members = materialize(members.join(group_sizes.where(F.col("length") > 1), "group"))
    items = items.join(
        _compute_skip_thresholds(members.where(F.col("length") > piece_items)),
        "id",
        "left",
    )
    items = materialize(items.fillna({"skips_from": NO_SKIP_THRESHOLD, "skipped": 0}))
    members = members.join(items.select("id", "skips_from"), "id")

    partial_counts = _count_pairs(
        members.where(F.col("length") < F.col("skips_from")), piece_items
    )
    exact_counts = _add_skipped_groups(partial_counts, members, items, least_similarity)
    directed_pairs = [
        F.struct(
            F.col(f"{item_prefix}item").alias("item"),
            F.col(f"{partner_prefix}item").alias("partner"),
            "shared",
            F.col(f"{item_prefix}groups").alias("item_groups"),
            F.col(f"{partner_prefix}groups").alias("partner_groups"),
        )
        for item_prefix, partner_prefix in (("", "other_"), ("other_", ""))
    ]
    return (
        _join_pair_attributes(exact_counts, items, "item", "groups", "least")
        .where(_meets_thresholds(F.col("shared"), least_similarity))
        .select(F.inline(F.array(directed_pairs)))
    )


def find_frequent_itemsets(memberships: DataFrame, least: int) -> DataFrame:
    """Return all itemsets (`items`) whose support count (`groups`) is at least `least`.

    Each pass extends itemsets by one item, in ascending order of item frequency and only through
    frequent pairs. A very large group therefore generates only candidates that other groups
    support, and the most frequent item comes last, so it never causes a fan-out.
    """
    frequent_items = materialize(
        count_groups_per_item(memberships).where(F.col("groups") >= least)
    )
    is_less_frequent = (F.col("item_groups") < F.col("partner_groups")) | (
        (F.col("item_groups") == F.col("partner_groups"))
        & (F.col("item") < F.col("partner"))
    )
    pairs = count_cooccurrences(
        memberships, frequent_items.withColumn("least", F.lit(least))
    )
    pairs = materialize(
        pairs.where(is_less_frequent).select("item", "partner", "shared")
    )
    itemsets = frequent_items.select(F.array("item").alias("items"), "groups").union(
        pairs.select(F.array("item", "partner"), "shared")
    )

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        extended_items = F.array_append("items", F.col("partner"))
        return (
            occurrences.join(pairs, "item")
            .select(
                "group", extended_items.alias("items"), F.col("partner").alias("item")
            )
            .join(memberships, ["group", "item"], "left_semi")
        )

    occurrences = extend_itemsets(memberships.withColumn("items", F.array("item")))
    while True:
        candidates = materialize(extend_itemsets(occurrences))
        support_counts = candidates.groupBy("items").agg(F.count("*").alias("groups"))
        frequent = materialize(support_counts.where(F.col("groups") >= least))
        if frequent.isEmpty():
            return itemsets.withColumn("items", F.sort_array("items"))
        itemsets = itemsets.union(frequent)
        occurrences = candidates.join(frequent, "items", "left_semi")
