import random

from tests.frames import frame
from vicinage.llm.components import connected_components


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return set(map(frozenset, components.values()))


def test_chains_stars_and_random_graphs(spark, any_limits):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 180)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(40)]
    degenerate_edges = [(7, 7), (500, 500), (None, 501), (1, 0)]
    labels = connected_components(
        frame(spark, "a long, b long", edges + degenerate_edges)
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    actual = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert actual == reference_components(edges)


def test_size_estimates_do_not_grow_across_iterations(spark):
    labels_df = connected_components(
        spark.range(200).selectExpr("id as a", "id + 1 as b")
    )
    assert labels_df.select("component").distinct().count() == 1
    assert (
        labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 63
    )


def test_empty_graph(spark):
    assert connected_components(frame(spark, "a string, b string", [])).isEmpty()
