"""Test co-occurrence counts and frequent itemsets against brute-force enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shopmill.operators import cooccurrence
from shopmill.operators.cooccurrence import count_cooccurrences, count_groups_per_item
from shopmill.reports.affinity import (
    find_frequent_bundles,
    frequent_baskets,
    find_similar_products,
)
from tests.brute_force import (
    read_dataset_rows,
    distinct,
    group_rows_by,
    filter_by_action,
)
from tests.support import assert_same_rows, create_df, transaction

ITEMS = [f"p{i}" for i in range(23)] + ["", "é"]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return [
        set(ITEMS),
        *[{"p0", *rng.sample(ITEMS, rng.randrange(6))} for _ in range(80)],
    ]


def run_pair_counts(spark, groups, least=2, **options):
    rows = [(f"g{i}", item) for i, items in enumerate(groups) for item in items]
    memberships_df = create_df(spark, "group string, item string", rows)
    items_df = count_groups_per_item(memberships_df).withColumn("least", F.lit(least))
    return count_cooccurrences(memberships_df, items_df, **options).select(
        "item", "partner", "shared"
    )


def reference_pair_counts(groups):
    counts = Counter(pair for items in groups for pair in permutations(items, 2))
    return [(*pair, count) for pair, count in counts.items() if count >= 2]


def reference_frequent_itemsets(baskets, least):
    itemsets = (
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return [
        (",".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in Counter(itemsets).items()
        if count >= least
    ]


@pytest.mark.parametrize("piece_items", [2, 256])
def test_cooccurrence_counts_are_exact_regardless_of_chunk_size(
    spark, groups, piece_items
):
    assert_same_rows(
        run_pair_counts(spark, groups, piece_items=piece_items),
        reference_pair_counts(groups),
    )


def test_supports_per_item_min_count(spark, groups):
    def meets_thresholds(item, partner, count):
        return count >= max(len(item), len(partner)) + 2

    pairs_df = run_pair_counts(spark, groups, least=F.length("item") + 2)
    assert_same_rows(
        pairs_df,
        [pair for pair in reference_pair_counts(groups) if meets_thresholds(*pair)],
    )


def test_large_group_is_fully_counted_without_self_join(spark):
    # Enumerating this group's 200 million pairs would take far too long.
    items = [f"p{i}" for i in range(20_000)]
    small_groups = list(zip(items[::2], items[1::2]))
    expected = [(*pair, 2) for group in small_groups for pair in permutations(group)]
    assert_same_rows(run_pair_counts(spark, [items, *small_groups]), expected)


@pytest.mark.parametrize("least_similarity", [0.0, 0.2])
def test_skipped_groups_count_toward_pair_thresholds(spark, groups, least_similarity):
    item_counts = Counter(item for items in groups for item in items)
    expected = [
        (item, partner, count)
        for item, partner, count in reference_pair_counts(groups)
        if count >= 3
        and count / (item_counts[item] + item_counts[partner] - count)
        >= least_similarity
    ]
    pairs_df = run_pair_counts(
        spark, groups, 3, piece_items=2, least_similarity=least_similarity
    )
    assert expected
    assert_same_rows(pairs_df, expected)


def test_low_overlap_product_pairs_are_pruned_before_lookup(spark):
    rng = random.Random(1)
    products = [f"p{i}" for i in range(60)]
    visitor_products = [
        rng.sample(products, rng.randrange(2, 9)) for _ in range(1_500)
    ] + [["x", "y"]] * 5
    rows = [
        (f"v{i}", product)
        for i, viewed in enumerate(visitor_products)
        for product in viewed
    ]
    with patch.object(
        cooccurrence, "materialize", wraps=cooccurrence.materialize
    ) as materialize_spy:
        similar_df = find_similar_products(
            create_df(spark, "long_term string, product_id string", rows)
        )
    materialized_dfs = [call.args[0] for call in materialize_spy.call_args_list]
    assert [df.count() for df in materialized_dfs if "other_id" in df.columns] == [1]
    assert_same_rows(similar_df, [("x", "y", 5, 1.0)])


def test_frequent_baskets_match_reference_itemsets(spark, awkward_dir):
    sessions = group_rows_by(
        filter_by_action(read_dataset_rows(awkward_dir), "purchase"), "short_term"
    ).values()
    baskets = [basket for rows in sessions if (basket := distinct(rows, "product_id"))]
    assert_same_rows(
        frequent_baskets(spark, awkward_dir), reference_frequent_itemsets(baskets, 2)
    )


def test_finds_large_itemsets_and_rounds_min_support_up(spark):
    baskets = ["abcde", "abcdef", "abcdeg", "fg", "fg", "a", "x"]
    rows = [
        transaction(short_term=f"s{i}", action="purchase", product_id=product)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    itemsets_df = find_frequent_bundles(
        create_df(spark, "transaction_history", rows), least_support=Fraction(1, 3)
    )
    assert_same_rows(itemsets_df, reference_frequent_itemsets(baskets, 3))
