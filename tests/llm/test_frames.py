import random
from itertools import accumulate

from pyspark.sql import functions as F

from labourpanel.llm import frames
from labourpanel.llm.components import connected_components
from tests.llm.support import get_executed_plan
from tests.support import create_dataframe, collect_tuples


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = frames.materialise_with_stats(
        create_dataframe(
            spark, "id long, names array<string>", [(1, ["x" * 1000, None]), (2, None)]
        )
    )
    assert table.count == 2 and 1000 < table.bytes < 1100
    assert "Broadcast" in get_executed_plan(spark.range(9).join(table.side, "id"))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_executed_plan(spark.range(9).join(table.side, "id"))


def test_undersized_bitmap_prefilter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SCREEN_WORDS", 8)
    passed = {
        row.id
        for row in frames.prefilter_by_bitmap(
            spark.range(2000), spark.range(0, 2000, 20), "id"
        ).collect()
    }
    assert passed > set(range(0, 2000, 20)) and len(passed) < 600


def test_prefix_sum_matches_exclusive_running_total(spark):
    df = spark.range(500).select(
        (F.col("id") % 3).alias("group"), F.xxhash64("id").alias("draw"), "id"
    )
    result = sorted(
        collect_tuples(frames.add_prefix_sum(df, ["group"], "draw", F.col("id")))
    )
    for group in range(3):
        values, prefix_sums = zip(*(row[2:] for row in result if row[0] == group))
        assert list(prefix_sums) == list(accumulate(values, initial=0))[:-1]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(30)]
        + [(199, n) for n in range(100, 199)]
        + [(7, 7), (0, 1)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(40)]
    expected = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected |= dict.fromkeys(merged, merged)
    labels = dict(
        collect_tuples(
            connected_components(create_dataframe(spark, "a long, b long", edges)).rows
        )
    )
    for node, members in expected.items():
        assert {
            other
            for other in expected
            if labels.get(other, other) == labels.get(node, node)
        } == members
