from collections import Counter

import pytest
from pyspark.sql import functions as F

from labourpanel.llm.mixing import MixtureLevel, allocate_budget, mix_sources
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, text
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (80, [10, 10, 20, 30, 10, 0]),
        # A source's shortfall is reallocated only to its sibling source.
        (240, [20, 40, 60, 90, 30, 0]),
        # A language's shortfall is reallocated to the other language in the same domain.
        (800, [20, 100, 280, 300, 100, 0]),
        # Budget moves to the other domain only when a whole domain is exhausted.
        (1320, [20, 100, 400, 600, 200, 0]),
        (99_999, [20, 100, 400, 2000, 2000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, budget, expected):
    supply_by_path = {
        "web/en/a": 10,
        "web/en/b": 50,
        "web/de/c": 200,
        "news/en/d": 1000,
        "news/de/e": 1000,
        "web/de/x": 999,
    }
    leaves_df = create_dataframe(
        spark,
        "path array<string>, supply long",
        [(path.split("/"), n) for path, n in supply_by_path.items()],
    )
    levels = [
        MixtureLevel("domain"),
        MixtureLevel("lang", {"news/en": 3}),
        MixtureLevel("source", {"x": 0}),
    ]
    budgets_df = allocate_budget(leaves_df, levels, budget, max_epochs=2)
    assert_rows_equal(
        budgets_df.select(F.array_join("path", "/"), "budget"),
        list(zip(supply_by_path, expected)),
    )


def test_each_leaf_is_sampled_in_seeded_epoch_order_up_to_its_budget(
    spark, without_broadcasts
):
    rows = [
        (n, text(n, 5 + n % 20), "en", "small" if n < 20 else None) for n in range(300)
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(
        docs_df,
        [MixtureLevel("lang"), MixtureLevel("source")],
        budget=1500,
        max_epochs=3,
        seed=7,
    )

    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    draws_df = epochs_df.select(
        "epoch",
        F.xxhash64(F.lit(7), "epoch", F.xxhash64("doc_id", "text")),
        "doc_id",
        "source",
    )
    cumulative_tokens, expected = Counter(), []
    for epoch, draw, doc_id, source in sorted(collect_tuples(draws_df)):
        num_tokens = 6 + doc_id % 20
        if cumulative_tokens[source] + num_tokens / 2 <= 750:
            expected.append((doc_id, epoch, num_tokens, draw))
        cumulative_tokens[source] += num_tokens
    assert {row[1] for row in expected} == {0, 1, 2}
    assert_rows_equal(mixed_df.select("doc_id", "epoch", "n_tokens", "draw"), expected)


def test_full_corpus_budget_keeps_each_edge_case_row_once(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"path": F.lit("p"), "epoch": F.lit("clash")}
    )
    mixed_df = mix_sources(
        docs_df, [MixtureLevel("lang", {"de": 9}), MixtureLevel("source")]
    )
    assert_rows_equal(
        mixed_df.drop("n_tokens", "draw"),
        [(*row, "p", 0) for row in EDGE_CASE_DOCUMENTS],
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
