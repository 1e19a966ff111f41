"""Test components, PageRank and Markov attribution against set merging and dense solvers."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np

from shopmill.operators.graphs import (
    connected_components,
    pagerank,
    removal_success_probabilities,
)
from shopmill.reports.affinity import product_navigation_rank
from shopmill.reports.campaigns import channel_removal_effects, compute_removal_effects
from shopmill.reports.customers import stitch_identities
from tests.brute_force import distinct, read_fact_rows, group_rows_by, filter_by_action
from tests.support import assert_same_rows, create_df, transaction, to_tuples

START = object()
SUCCESS = object()
FAILURE = object()


def reference_pagerank(nodes: list, weights: Counter) -> np.ndarray:
    transitions = np.array(
        [[weights[src, dst] for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    num_nodes = len(nodes)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def reference_success_probability(weights: Counter, states: list) -> float:
    """Return the probability of reaching SUCCESS from START via only the given `states`."""
    states = [START, *states]
    out_weights = [
        sum(count for (src, _), count in weights.items() if src == state)
        for state in states
    ]
    counts = np.array(
        [[weights[src, dst] for dst in [*states, SUCCESS]] for src in states]
    )
    probs = counts / np.array(out_weights)[:, None]
    return float(np.linalg.solve(np.eye(len(states)) - probs[:, :-1], probs[:, -1])[0])


def test_long_chains_and_hubs_become_one_component_each(spark):
    chain = list(pairwise(f"c{i}" for i in range(300)))
    star = [("hub", f"s{i}") for i in range(100)]
    edges_df = create_df(
        spark, "src string, dst string", [*chain, *star, ("a", "b"), ("b", "a")]
    )
    component_sizes = Counter(
        component for _, component in to_tuples(connected_components(edges_df))
    )
    assert sorted(component_sizes.values()) == [2, 101, 300]


def test_identities_are_stitched_through_shared_browsers(spark):
    rng = random.Random(1)
    links = [(f"u{rng.randrange(90)}", f"v{rng.randrange(90)}") for _ in range(110)]
    links += [("v1", "u1"), ("", ""), ("é", ""), ("Z", ""), *links[:5]]
    clusters = []
    for user_id, browser in links:
        endpoints = {("user", user_id), ("browser", browser)}
        overlapping = [cluster for cluster in clusters if cluster & endpoints]
        clusters = [c for c in clusters if c not in overlapping] + [
            endpoints.union(*overlapping)
        ]
    expected = []
    for cluster in clusters:
        users = [node_id for node_type, node_id in cluster if node_type == "user"]
        expected += [
            (user, min(users), len(users), len(cluster) - len(users)) for user in users
        ]

    history_df = create_df(spark, "user_id string, long_term string", links)
    assert_same_rows(stitch_identities(history_df), expected)


def test_navigation_rank_matches_reference_pagerank(spark, awkward_dir):
    views = filter_by_action(read_fact_rows(awkward_dir), "view")
    views = [row for row in views if row["product_id"] is not None]
    paths = [
        [row["product_id"] for row in rows]
        for rows in group_rows_by(views, "short_term").values()
    ]
    weights = Counter(
        edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]
    )
    products = sorted(distinct(views, "product_id"))
    in_weights = [sum(weights[src, dst] for src in products) for dst in products]
    expected = zip(products, reference_pagerank(products, weights).tolist(), in_weights)
    assert_same_rows(
        product_navigation_rank(spark, awkward_dir), expected, tolerance=1e-8
    )


def test_pagerank_handles_dangling_nodes_cycles_and_isolated_nodes(spark):
    node_ids = list("abcde")
    weights = Counter({("a", "b"): 3, ("a", "c"): 1})
    weights.update([("c", "d"), ("d", "c")])
    nodes_df = create_df(spark, "node string", [(node_id,) for node_id in node_ids])
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    ranks_df = pagerank(
        nodes_df, create_df(spark, "src string, dst string, weight bigint", edges)
    )
    assert_same_rows(
        ranks_df, zip(node_ids, reference_pagerank(node_ids, weights).tolist()), 1e-8
    )


def test_removal_effects_match_markov_chain_solved_without_each_channel(
    spark, awkward_dir
):
    sessions = [
        rows[0] | {"bought": bool(filter_by_action(rows, "purchase"))}
        for rows in group_rows_by(read_fact_rows(awkward_dir), "short_term").values()
    ]
    journeys = []
    for visitor_sessions in group_rows_by(sessions, "long_term").values():
        path = [START]
        for session in visitor_sessions:
            path.append(session["source"])
            if session["bought"] or session is visitor_sessions[-1]:
                journeys.append([*path, SUCCESS if session["bought"] else FAILURE])
                path = [START]
    weights = Counter(edge for journey in journeys for edge in pairwise(journey))
    channels = list(group_rows_by(sessions, "source"))

    def build_expected_row(channel):
        removal_prob = reference_success_probability(
            weights, [other for other in channels if other != channel]
        )
        journey_count = sum(channel in journey for journey in journeys)
        return (
            channel,
            journey_count,
            removal_prob,
            1 - removal_prob / reference_success_probability(weights, channels),
        )

    assert_same_rows(
        channel_removal_effects(spark, awkward_dir), map(build_expected_row, channels)
    )


def test_removal_effect_is_null_without_purchases(spark):
    facts_df = create_df(spark, "transaction_history", [transaction(source="mail")])
    assert_same_rows(compute_removal_effects(facts_df), [("mail", 1, 0.0, None)])


def solve_removal_probabilities(spark, edges):
    edges_df = create_df(spark, "src string, dst string, weight bigint", edges)
    return removal_success_probabilities(edges_df, "start", "won")


def test_slowly_absorbing_chain_is_solved_in_few_iterations(spark):
    edges = [("start", "a", 1), ("start", "lost", 1), ("a", "a", 5), ("a", "b", 1)]
    probs_df = solve_removal_probabilities(
        spark, [*edges, ("b", "a", 9997), ("b", "won", 1), ("b", "lost", 2)]
    )
    assert_same_rows(probs_df, [("start", 1 / 6), ("a", 0.0), ("b", 0.0)])


def test_large_markov_chain_matches_dense_solution(spark):
    num_states, rng = 1100, random.Random(2)
    transitions = np.zeros((num_states, num_states))
    direct_success_probs = np.zeros(num_states)
    edges = []
    for state in range(num_states):
        next_state = rng.randrange(20)
        success_weight = rng.randint(1, 90)
        transitions[state, next_state], direct_success_probs[state] = (
            0.05,
            success_weight / 100,
        )
        out_edges = {
            str(next_state): 5,
            "won": success_weight,
            "lost": 95 - success_weight,
        }
        edges += [
            ("start", str(state), 1),
            *((str(state), *edge) for edge in out_edges.items()),
        ]
    expected_visits = np.linalg.inv(np.eye(num_states) - transitions)
    success_probs = expected_visits @ direct_success_probs
    hit_probs = expected_visits.mean(axis=0) / np.diag(expected_visits)
    removal_probs = zip(
        map(str, range(num_states)),
        (success_probs.mean() - hit_probs * success_probs).tolist(),
    )
    assert_same_rows(
        solve_removal_probabilities(spark, edges),
        [("start", float(success_probs.mean())), *removal_probs],
    )
