"""Graph algorithms implemented as iterative joins. Edges have `src` and `dst` columns."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.sources.scratch import materialize

STEPS_PER_CHECK = 6


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return materialize(
        edges.where(F.col("src") != F.col("dst")).select(endpoints).distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: whichever of itself and its neighbours has the lowest hash."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in ("src", "dst")
    ]
    return materialize(
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            F.least(*hashed_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _replace_with_leader(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined_df = rows.join(
        leaders.select("node", "leader").toDF(column, "_leader"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges nodes
    into their leaders, so the graph shrinks geometrically even along chains. High-degree nodes are
    only aggregated map-side or joined to their single leader.
    """
    edges = _distinct_edges(edges)
    leader_mappings = []
    for seed in itertools.count():
        leaders = _elect_leaders(edges, seed)
        leader_mappings.append(leaders)
        edges = _distinct_edges(
            _replace_with_leader(
                _replace_with_leader(edges, "src", leaders), "dst", leaders
            )
        )
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    while leader_mappings:
        components = _replace_with_leader(leader_mappings.pop(), "leader", components)
    return components.select("node", F.col("leader").alias("component"))


@contextmanager
def _transition_probabilities(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield transition probabilities (`chance`), partitioned by `src` and cached across iterations.

    Partitions lost to executor failure are recomputed from shared storage.
    """
    probability = F.col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    transitions = (
        materialize(edges).select("src", "dst", probability.alias("chance")).persist()
    )
    try:
        yield transitions
    finally:
        transitions.unpersist()


def _l1_distance(ranks: DataFrame, other_ranks: DataFrame) -> float:
    """Return the sum of absolute per-node differences in `share`."""
    deltas = (
        ranks.union(other_ranks.select("src", -F.col("share")))
        .groupBy("src")
        .sum("share")
    )
    return deltas.agg(F.sum(F.abs("sum(share)"))).first()[0] or 0.0


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add the weighted PageRank `score` to distinct `node` rows.

    With probability `damping`, the random walk follows an edge chosen in proportion to `weight`.
    Otherwise, and always from a dangling node, it teleports to a random node. The teleport mass is
    uniform, so it is a scalar that is recomputed every `STEPS_PER_CHECK` steps. Iteration stops
    when the L1 change in ranks over those steps is within `tolerance`.
    """
    sources = edges.select(
        F.col("src").alias("node"), F.lit(1).alias("_has_edges")
    ).distinct()
    nodes = materialize(nodes.join(sources, "node", "left"))
    num_nodes = max(nodes.count(), 1)
    ranks = nodes.select(
        F.col("node").alias("src"), F.lit(1 / num_nodes).alias("share")
    )
    prev_ranks = None
    with _transition_probabilities(edges) as transitions:
        while True:
            ranked_nodes = ranks.toDF("node", "share").join(nodes, "node")
            sums = ranked_nodes.agg(
                F.sum("share"), F.sum(F.col("share") * F.col("_has_edges"))
            ).first()
            total_mass, link_mass = sums[0] or 1.0, damping * (sums[1] or 0.0)
            ranks = ranks.withColumn("share", F.col("share") / total_mass)
            if prev_ranks is not None and _l1_distance(ranks, prev_ranks) <= tolerance:
                break
            prev_ranks, teleports = ranks, nodes.select(
                "node", F.lit((1 - link_mass / total_mass) / num_nodes)
            )
            for _ in range(STEPS_PER_CHECK):
                contribution = (damping * F.col("share") * F.col("chance")).alias(
                    "share"
                )
                contributions = transitions.join(ranks, "src").select(
                    F.col("dst").alias("src"), contribution
                )
                ranks = (
                    contributions.union(teleports)
                    .groupBy("src")
                    .agg(F.sum("share").alias("share"))
                )
            ranks = materialize(ranks)
    return nodes.join(ranks.toDF("node", "score"), "node").drop("_has_edges")


def _extrapolate_success(
    prev_walks: DataFrame, walks: DataFrame, goal: str
) -> DataFrame:
    """Estimate each walk's final `success`, assuming transient mass decays at its latest rate.

    The estimate is exact once the relative distribution over transient states is stationary;
    `doubt` is the residual that measures the deviation from this.
    """
    old = F.zeroifnull("old")
    new = F.zeroifnull("share")
    is_goal = F.col("src") == goal
    walk_window = Window.partitionBy("removed")
    transient_masses = [
        F.sum(F.when(~is_goal, mass)).over(walk_window) for mass in (new, old)
    ]
    decay_factor = F.col("kept")
    return (
        walks.unionByName(
            prev_walks.withColumnRenamed("share", "old"), allowMissingColumns=True
        )
        .groupBy("removed", "src")
        .agg(F.sum("old").alias("old"), F.sum("share").alias("share"))
        .withColumn(
            "kept",
            F.least(F.zeroifnull(F.try_divide(*transient_masses)), F.lit(1 - 1e-15)),
        )
        .groupBy("removed")
        .agg(
            F.sum(
                F.when(
                    is_goal, new + (new - old) * decay_factor / (1 - decay_factor)
                ).otherwise(0)
            ).alias("success"),
            F.sum(F.when(~is_goal, F.abs(new - decay_factor * old)).otherwise(0)).alias(
                "doubt"
            ),
        )
    )


def removal_success_probabilities(
    edges: DataFrame, start: str, goal: str, tolerance: float = 1e-12
) -> DataFrame:
    """Solve the absorbing Markov chain whose transition counts are given by `weight`.

    For each `removed` state, `success` is the probability of reaching `goal` from `start` without
    entering that state. `start` has no incoming transitions, so its row holds the baseline
    probability. All walks advance together as one sparse (removed state, state) table joined with
    the edges.
    """
    goal_self_loop = edges.sparkSession.range(1).select(
        F.lit(goal), F.lit(goal), F.lit(1)
    )
    # Drop the input's self-loops to speed up convergence; they do not affect the outcome.
    transition_counts = (
        edges.where(F.col("src") != F.col("dst"))
        .select("src", "dst", "weight")
        .union(goal_self_loop)
    )
    with _transition_probabilities(transition_counts) as transitions:
        states = transitions.where(F.col("src") != goal).select(
            F.col("src").alias("removed")
        )
        initial_distribution = F.map_from_arrays(
            F.lit([start, goal]), F.lit([1.0, 0.0])
        )
        walks = states.distinct().select(
            "removed", F.explode(initial_distribution).alias("src", "share")
        )
        while True:
            prev_walks = walks
            for _ in range(STEPS_PER_CHECK):
                walks = (
                    walks.join(transitions, "src")
                    .where(F.col("dst") != F.col("removed"))
                    .groupBy("removed", F.col("dst").alias("src"))
                    .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
                )
            walks = materialize(walks)
            estimates = materialize(_extrapolate_success(prev_walks, walks, goal))
            if estimates.where(F.col("doubt") > tolerance).isEmpty():
                return estimates.drop("doubt")
