import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labourpanel.llm import sharding
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


def compute_optimal_capacity(sizes, num_shards):
    """Return the smallest maximum shard size over all contiguous splits, using dynamic programming."""
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def find_min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[split] - prefix_sums[start],
                find_min_capacity(split, remaining_shards - 1),
            )
            for split in range(start, len(prefix_sums))
        )

    return find_min_capacity(0, num_shards)


@given(
    st.lists(st.sampled_from([1, 2, 3, 10, 200]), min_size=1, max_size=25),
    st.integers(1, 8),
)
def test_balanced_splits_respect_capacity_and_use_every_shard(sizes, num_shards):
    boundaries = list(accumulate(sizes, initial=0))
    capacity = compute_optimal_capacity(sizes, num_shards)
    shard_sizes = [
        end - start
        for start, end in pairwise(
            [
                0,
                *sharding.find_balanced_splits(boundaries, capacity, num_shards),
                sum(sizes),
            ]
        )
    ]
    assert (
        max(shard_sizes) == capacity
        and min(shard_sizes) > 0
        and len(shard_sizes) == min(num_shards, len(sizes))
    )


@pytest.mark.parametrize("copies", [1, 200])
def test_finds_optimal_capacity_with_coarse_histogram(spark, monkeypatch, copies):
    monkeypatch.setattr(sharding, "CELLS_PER_PASS", 16)
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 2)
    rng = random.Random(0)
    rows = [(n, max(n, copies), rng.randrange(1, 1000)) for n in range(600)]
    docs_df = create_dataframe(spark, "doc_id long, group long, size long", rows)
    assigned_df = sharding.assign_shards(docs_df, 7, F.col("group"), F.col("size"))
    assignments = (
        assigned_df.withColumn("order", F.xxhash64(F.lit(0), "group"))
        .orderBy("order")
        .collect()
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        group_sizes[row.group] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len(assignments) == 600 and len(
        {(row.group, row.shard) for row in assignments}
    ) == len(group_sizes)
    assert [row.shard for row in assignments] == sorted(
        row.shard for row in assignments
    ) and set(shard_sizes) == set(range(7))
    assert (
        max(shard_sizes.values())
        == assignments[0].capacity
        == compute_optimal_capacity(group_sizes.values(), 7)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_skewed_duplicates_are_spread_across_tasks_without_changing_slots(
    spark, monkeypatch, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    rows = (
        [(n, f"text {n}") for n in range(200)]
        + [(None, "same")] * 900
        + [(7, None)] * 100
        + [(8, "same")] * 2
    )
    docs_df = documents(spark, rows)
    baseline_df = sharding.assign_shards(docs_df, 3, F.col("text"), F.length("text"))
    monkeypatch.setattr(sharding, "REPEATS_PER_TASK", 50)
    rebalanced_df = sharding.assign_shards(docs_df, 3, F.col("text"), F.length("text"))
    assignments = rebalanced_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in assignments) == Counter(
        collect_tuples(baseline_df)
    )
    assert (
        max(Counter(row.task for row in assignments if row.doc_id is None).values())
        < 300
    )


def test_written_shards_round_trip_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assigned_df = sharding.assign_shards(
        docs_df.withColumn("slot", F.lit("clash")), 24, F.col("text"), F.length("text")
    )
    sharding.write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=2)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(docs_df.columns),
        EDGE_CASE_DOCUMENTS,
    )
