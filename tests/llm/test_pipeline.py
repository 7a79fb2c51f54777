from pyspark.sql import functions as F

import corpus_pipeline
from labourpanel.session import materialise
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, text
from tests.llm.test_toxicity import LABELS_SCHEMA, build_labelled_corpus
from tests.support import create_dataframe


def test_each_stage_processes_edge_case_rows_and_empty_input(spark, tmp_path):
    rows, labels = build_labelled_corpus()
    benchmark_text = "the quick question asks which made up answer a model would give"
    rows += [
        (1000, text(2000, 300)),
        (1001, text(2000, 300)),
        (1002, text(2000, 295)),
        (1003, f"{text(2001)} {benchmark_text}"),
    ]
    conflicting_columns = (
        "row",
        "key",
        "doc",
        "score",
        "path",
        "epoch",
        "n_tokens",
        "shard",
        "odd.name",
    )
    docs_df = documents(spark, rows + EDGE_CASE_DOCUMENTS).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_dataframe(
        spark, "item_id long, text string", [(1, benchmark_text)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert stage(spark, docs_df.limit(0), str(tmp_path)).count() == 0
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in docs_df.select("doc_id").collect()
        )

    non_toxic_ids = [doc_id for doc_id in range(900) if doc_id % 7]
    edge_case_ids = [9001, 9003, 9004, 9005, 9006, 9009, 9009, 9011]
    assert ids_by_stage["toxicity"] == sorted(
        [-1, -1, *non_toxic_ids, 1000, 1001, 1002, 1003, *edge_case_ids, 9002, 9011]
    )
    assert ids_by_stage["near_duplicates"] == [
        -1,
        -1,
        *non_toxic_ids,
        1000,
        1003,
        *edge_case_ids,
    ]
    assert ids_by_stage["decontamination"] == [
        -1,
        -1,
        *non_toxic_ids,
        1000,
        *edge_case_ids,
    ]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and ids_by_stage["mixing"].count(9004) == 2
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs_df.select("shard").distinct().count() == 24


def test_shared_passage_drops_no_documents_and_aggregates_one_row_per_text(
    spark, tmp_path, tallies
):
    docs_df = documents(
        spark, [(n, f"{text(1, 100)} {text(100 + n, 20)}") for n in range(300)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_dataframe(spark, LABELS_SCHEMA, [(n, 0) for n in range(300)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies):
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.count() == 300
        num_summed_rows, num_texts = tallies.pop()
        assert num_summed_rows == num_texts > 100
