"""Test the graph jobs against pure Python on chains, hubs, cycles and disconnected components."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkreel import cluster, sql
from linkreel.graph import communities, components, depth, pagerank, redirects, sweeps
from linkreel.sources import files
from tests.support import multiset, make_df, rows, run_sql, table

EDGE_SCHEMA = "source string, target string"


def sample_edges(sample) -> list[tuple[str, str]]:
    edges = run_sql(sample, sql.render_statement("related_edges")).to_pylist()
    return [(edge["source"], edge["target"]) for edge in edges]


def modularity(edges, community_by_node) -> float:
    community_volumes = Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    internal_fraction = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    ) / len(edges)
    return internal_fraction - sum(
        (volume / community_volumes.total()) ** 2
        for volume in community_volumes.values()
    )


def group_by_label(labels_df) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_chain_hub_and_pair(spark):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}")[:: 1 if n % 3 else -1] for n in range(200)]
    hub = [(f"s{n}", "hub") for n in range(50)]
    pair = [("", "x"), ("x", "")]
    labels_df = components.connected_components(
        make_df(spark, chain + hub + pair, EDGE_SCHEMA).repartition(8)
    )
    assert group_by_label(labels_df) == {
        frozenset(sum(edges, ())) for edges in (chain, hub, pair)
    }


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_matches_linear_system_solution(spark):
    rng = random.Random(3)
    edges = {
        (rng.choice([0, rng.randrange(20)]), rng.randrange(30)) for _ in range(120)
    }
    edges = sorted({(a, b) for a, b in edges if a != b} | {(5, 40), (40, 41), (41, 40)})
    nodes = sorted(set(sum(edges, ())))
    transitions = np.array([[(a, b) in edges for a in nodes] for b in nodes], float)
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.5 * transitions / transitions.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.5 / len(nodes)))

    edges_df = make_df(spark, [(str(a), str(b)) for a, b in edges], EDGE_SCHEMA)
    scores = dict(pagerank.pagerank(edges_df, damping=0.5, tolerance=1e-6).collect())
    assert (
        sum(abs(scores[str(node)] - score) for node, score in zip(nodes, exact_scores))
        < 2e-6
    )


def test_sample_pagerank_is_a_fixed_point(spark, sample):
    edges = sample_edges(sample)
    stored_ids = set(
        run_sql(sample, "SELECT id FROM primary_snippets")["id"].to_pylist()
    )
    ranked_rows = pagerank.related_pagerank(spark, sample).collect()
    scores = {row.video_id: row.score for row in ranked_rows}
    out_degrees = Counter(a for a, _ in edges)
    dangling_mass = sum(
        score for node, score in scores.items() if node not in out_degrees
    )
    expected = dict.fromkeys(
        sum(edges, ()), (0.15 + 0.85 * dangling_mass) / len(scores)
    )
    for source, target in edges:
        expected[target] += 0.85 * scores[source] / out_degrees[source]
    assert scores == pytest.approx(expected, rel=1e-7)
    assert all(row.is_held == (row.video_id in stored_ids) for row in ranked_rows)


def test_distances_follow_edge_direction_and_break_ties_by_smallest_seed(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(20)]
    edges = [
        *chain,
        ("z", "c0"),
        ("b", "c0"),
        ("a", "detour"),
        ("detour", "c0"),
        ("upstream", "a"),
    ]
    seeds_df = make_df(
        spark, [("a",), ("b",), ("z",), ("z",), ("alone",)], "node string"
    )
    assert rows(
        depth.compute_distances(
            make_df(spark, [*edges, ("c20", "c3")], EDGE_SCHEMA), seeds_df
        )
    ) == multiset(
        *((seed, 0, seed) for seed in ("a", "b", "z", "alone")),
        *((f"c{n}", n + 1, "b") for n in range(21)),
        ("detour", 1, "a"),
        ("upstream", None, None),
    )


def test_long_chain_converges_in_far_fewer_iterations_than_edges(spark, monkeypatch):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(1000)]
    extra_edges = [
        ("c100", "c300"),
        ("c700", "c650"),
        ("x", "y"),
        ("y", "x"),
        ("y", "c900"),
    ]
    checkpoint_calls = []
    original_checkpoint = cluster.checkpoint
    monkeypatch.setattr(
        cluster,
        "checkpoint",
        lambda df: checkpoint_calls.append(1) or original_checkpoint(df),
    )
    seeds_df = make_df(spark, [("c0",)], "node string")
    assert rows(
        depth.compute_distances(
            make_df(spark, chain + extra_edges, EDGE_SCHEMA), seeds_df
        )
    ) == multiset(
        *((f"c{n}", n if n < 300 else n - 199, "c0") for n in range(1001)),
        ("x", None, None),
        ("y", None, None),
    )
    assert len(checkpoint_calls) < 50


@pytest.mark.usefixtures("as_if_large")
def test_resolves_redirect_chains_and_detects_cycles(spark):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(100)]
    edges += [(f"fan{n}", "c98") for n in range(30)]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into loop", "x"),
        ("p", "q"),
        ("q", "p"),
    ]
    edges += [("self", "self"), ("to self", "self"), ("failed", None), (None, "x")]
    edges += [("rechecked", "x"), ("rechecked", "failed"), ("rechecked", None)]
    links = [
        {"link_id": n, "url": a, "validated_url": b} for n, (a, b) in enumerate(edges)
    ]
    assert rows(
        redirects.resolve_final_targets(table(spark, "validated_links", links))
    ) == multiset(
        *((f"c{n}", "c100", 100 - n) for n in range(100)),
        *((f"fan{n}", "c100", 3) for n in range(30)),
        *((url, None, None) for url in ("x", "y", "z", "into loop", "p", "q")),
        ("self", "self", 0),
        ("to self", "self", 1),
        ("failed", "failed", 0),
        ("rechecked", "failed", 1),
    )


def test_cliques_joined_by_one_edge_are_separate_communities(spark):
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "abc"]
    clique_edges = [
        (a, b) for clique in cliques for a in clique for b in clique if a < b
    ]
    edges_df = make_df(
        spark, [*clique_edges, ("a0", "b0"), ("b1", "c0"), ("x", "y")], EDGE_SCHEMA
    )
    assert group_by_label(communities.detect_communities(edges_df)) == set(
        map(frozenset, [*cliques, "xy"])
    )


@pytest.mark.parametrize("edges_per_block", [80, 10_000])
def test_block_sweeps_match_reference_implementation(
    spark, as_if_large, monkeypatch, edges_per_block
):
    monkeypatch.setattr(cluster, "ROWS_PER_TASK", edges_per_block)
    rng = random.Random(1)
    node_ids = [f"{'aéZ😀'[n % 4]}{n}" for n in range(50)]
    weights = defaultdict(Counter)
    for a, b in [
        *(rng.choices(node_ids, k=2) for _ in range(70)),
        *(("hub", n) for n in node_ids),
    ]:
        weights[a][b] = weights[b][a] = rng.choice([1, 1, 2])
    volumes = Counter(
        {node: neighbor_weights.total() for node, neighbor_weights in weights.items()}
    )
    singletons = [(node, volumes[node], node) for node in volumes]
    nodes_df = make_df(spark, singletons, "node string, volume long, label string")
    hashes_col = F.array(*(F.xxhash64("node", F.lit(sweep)) for sweep in range(2)))
    hashes_by_node = dict(nodes_df.select("node", hashes_col).collect())

    def find_best_label(node, labels):
        def score_label(label):
            other_members = [
                other for other in labels if labels[other] == label and other != node
            ]
            expected_weight = volumes[node] * (
                sum(volumes[other] for other in other_members) / volumes.total()
            )
            return (
                sum(weights[node][n] for n in other_members) - expected_weight,
                label == labels[node],
                label,
            )

        return max({labels[other] for other in [node, *weights[node]]}, key=score_label)

    expected = {node: node for node in volumes}
    for sweep, parity in [(0, 0), (0, 1), (1, 0)]:
        expected |= {
            n: find_best_label(n, expected)
            for n in volumes
            if hashes_by_node[n][sweep] % 2 == parity
        }
    edges = [(a, b, weight) for a in weights for b, weight in weights[a].items()]
    edges_df = make_df(spark, edges, f"{EDGE_SCHEMA}, weight long")
    result_df = sweeps.move_nodes(
        nodes_df, edges_df, len(edges), volumes.total(), tolerance=1.0
    )
    assert rows(result_df) == multiset(*expected.items())


def test_repeated_optimization_detects_weak_communities(spark):
    rng, edges = random.Random(0), set()
    while len(edges) < 3000:
        a, b = rng.randrange(600), rng.randrange(600)
        b += a % 10 - b % 10 if rng.random() < 0.53 else 0
        edges |= {(str(min(a, b)), str(max(a, b)))} if a != b else set()
    planted_modularity = modularity(
        edges, {str(node): node % 10 for node in range(600)}
    )
    community_by_node = dict(
        communities.detect_communities(make_df(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert modularity(edges, community_by_node) > planted_modularity - 0.08


def test_sample_communities_have_high_modularity(spark, sample):
    edges = {tuple(sorted(edge)) for edge in sample_edges(sample)}
    community_rows = communities.related_communities(spark, sample).collect()
    community_by_node = {row.video_id: row.community_id for row in community_rows}
    assert modularity(edges, community_by_node) > 0.7

    component_rows = run_sql(
        sample, sql.render_statement("related_components")
    ).to_pylist()
    component_by_node = {r["video_id"]: r["component_id"] for r in component_rows}
    sizes = Counter(community_by_node.values())
    assert len(community_rows) == len(component_by_node)
    for video_id, community_id, size in community_rows:
        assert community_by_node[community_id] == community_id <= video_id
        assert (component_by_node[video_id], size) == (
            component_by_node[community_id],
            sizes[community_id],
        )


def test_materialize_iteration_deletes_only_its_own_intermediate_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    first_df, _ = cluster.materialize_iteration(input_df, input_df)
    second_df, _ = cluster.materialize_iteration(first_df, first_df)
    assert not any(files.exists(spark, path) for path in first_df.inputFiles())
    assert rows(input_df) == rows(second_df) == multiset((0,), (1,), (2,))
