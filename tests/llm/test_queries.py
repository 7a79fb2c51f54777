import duckdb
import pyarrow as pa
import pytest

from labourpanel.llm import __main__ as command_line
from labourpanel.llm import queries, queries_sql
from tests.support import assert_rows_equal, get_data_dir

TABLES = ("documents", "pages", "embeddings", "labels", "benchmark")

EXPECTED_SCHEMAS = {
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.duplicate_classes: "doc_id:bigint,class_id:bigint,class_size:bigint,is_representative:boolean",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,"
        "score:double"
    ),
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.shard_manifest: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.source_mixture: "doc_id:bigint,domain:string,lang:string,source:string,epoch:int,n_tokens:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, job):
    result_df = job(
        spark,
        {
            name: queries.read_table(spark, get_data_dir("sf0.001"), name).limit(0)
            for name in TABLES
        },
    )
    assert result_df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[job]}")
    assert result_df.collect() == []


def test_cli_exposes_all_jobs_and_saves_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "personal_data_spans",
            get_data_dir("sf0.001"),
            "--save",
            str(tmp_path / "spans"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "spans")).filter("n_email > 0").count() > 0
    assert set(command_line.JOBS) == set(EXPECTED_SCHEMAS)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            queries.language_model_scores,
            queries_sql.TOKEN_FREQUENCY_SCORES,
            id="language_model",
        ),
        pytest.param(queries.url_verdicts, queries_sql.LONGEST_URL_RULES, id="urls"),
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
    ],
)
def test_sql_expressible_columns_match_duckdb(spark, job, statement):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = job(spark, data_dir).toArrow()
        connection.register("result", result)
        expected = pa.table(connection.sql(statement))
    assert_rows_equal(result.select(expected.column_names), expected)
