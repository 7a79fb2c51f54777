"""Tests for readers and writers. All payloads and input files, including malformed ones, are synthetic."""

import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from labourpanel.sources import csv_files, jsonstat
from labourpanel.sources import store as store_module
from labourpanel.sources.archive import archive_files, archive_responses
from labourpanel.sources.csv_files import (
    MissingColumnError,
    read_csv_table,
    read_deliveries,
    write_csv_table,
)
from labourpanel.sources.inputs import MissingInput, read_required
from labourpanel.sources.payloads import parse_json_object
from labourpanel.sources.store import Store
from tests.odd_tables import timestamp_at, cube
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    create_job_inputs,
    collect_tuples,
)

PAIRS_SCHEMA = "name string, n int"
EDGE_CASE_STRINGS = [
    "",
    None,
    " padded ",
    "00",
    'a "quoted", text',
    '"',
    "\\",
    "one\r\ntwo\nthree\r",
    "#1",
    "Ｅ́",
    "NaN",
]


def inject_failure(df):
    return df.withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))


def cubes(spark, *bodies):
    rows = [
        (n, "cube", 1, "wages", timestamp_at(0), 200, body)
        for n, body in enumerate(bodies)
    ]
    return jsonstat.parse_cubes(create_job_inputs(spark, responses=rows)["responses"])


class TestStoredTable:
    def test_replace_append_and_upsert(self, spark, tmp_path):
        unkeyed = Store(spark, tmp_path).table("plain", PAIRS_SCHEMA)
        keyed = Store(spark, tmp_path).table("keyed", key=["name"])
        for table in (unkeyed, keyed):
            table.replace(create_dataframe(spark, PAIRS_SCHEMA, [("gone", 0)]))
            table.replace(
                create_dataframe(spark, PAIRS_SCHEMA, [("a", 1), ("a", 2), ("b", 3)])
            )
        snapshot_df = keyed.read()
        unkeyed.append(create_dataframe(spark, PAIRS_SCHEMA, [("a", 1)]))
        keyed.upsert(
            create_dataframe(spark, PAIRS_SCHEMA, [("a", 4), ("c", 5), ("c", 6)])
        )
        keyed.upsert(create_dataframe(spark, PAIRS_SCHEMA, [("c", 7)]))

        assert_rows_equal(unkeyed.read(), [("a", 1), ("a", 1), ("a", 2), ("b", 3)])
        assert_rows_equal(
            Store(spark, tmp_path).read("keyed"), [("a", 4), ("b", 3), ("c", 7)]
        )
        assert_rows_equal(snapshot_df, [("a", 1), ("a", 2), ("b", 3)])
        assert keyed.superseded() == [f"{tmp_path}/keyed/version=1"]

    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path):
        table = Store(spark, tmp_path).table("t", PAIRS_SCHEMA, key=["name"])
        table.replace(create_dataframe(spark, PAIRS_SCHEMA, [("a", 1)]))
        for write in (table.replace, table.upsert):
            with pytest.raises(Exception, match="stopped"):
                write(inject_failure(table.read()))
        table.stage(create_dataframe(spark, PAIRS_SCHEMA, [("a", 9)]))
        assert_rows_equal(table.read(), [("a", 1)])
        table.upsert(create_dataframe(spark, PAIRS_SCHEMA, [("b", 2)]))
        assert_rows_equal(table.read(), [("a", 1), ("b", 2)])

    def test_repeated_upserts_are_compacted_into_one_version(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
        table = Store(spark, tmp_path / "odd [folder] day=1").table(
            "t", PAIRS_SCHEMA, key=["name"]
        )
        for n, name in enumerate("aba"):
            table.upsert(create_dataframe(spark, PAIRS_SCHEMA, [(name, n)]))
        assert len(table.folders()) == 1
        assert_rows_equal(table.read(), [("a", 2), ("b", 1)])

    def test_large_table_is_not_rewritten_for_small_upserts(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
        table = Store(spark, tmp_path).table("t", PAIRS_SCHEMA, key=["name"])
        table.replace(
            spark.range(5000).selectExpr("md5(string(id)) AS name", "id AS n")
        )
        for n in range(3):
            table.upsert(create_dataframe(spark, PAIRS_SCHEMA, [("a", n)]))
        assert len(table.folders()) == 4 and not table.superseded()

    def test_csv_table_keeps_only_current_rows_and_limits_rows_per_file(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
        table = Store(spark, tmp_path).csv_table(
            "raw/t", PAIRS_SCHEMA, partition_by=["name"]
        )
        table.replace(create_dataframe(spark, PAIRS_SCHEMA, [("gone", 0)]))
        table.replace(
            create_dataframe(
                spark, PAIRS_SCHEMA, [("a", n) for n in range(5)]
            ).coalesce(1)
        )
        assert_rows_equal(
            spark.read.csv(f"{tmp_path}/raw/t", header=True),
            [(str(n), "a") for n in range(5)],
        )
        assert len(list(tmp_path.glob("raw/t/name=a/*.csv"))) == 3

    def test_read_distinguishes_missing_table_from_empty_table(self, spark, tmp_path):
        table = Store(spark, tmp_path).csv_table(
            "t", PAIRS_SCHEMA, partition_by=["name"]
        )
        with pytest.raises(MissingInput):
            table.read()
        table.replace(create_dataframe(spark, PAIRS_SCHEMA, []))
        assert (
            table.read().dtypes == [("name", "string"), ("n", "int")]
            and table.read().isEmpty()
        )

    def test_append_is_idempotent_per_label(self, spark, tmp_path):
        table = Store(spark, tmp_path).table("t", PAIRS_SCHEMA, partition_by=["name"])
        for label, rows in [
            ("first", []),
            ("second", [("007", 1)]),
            ("second", [("007", 1)]),
            ("third", [("a/b", 2)]),
        ]:
            table.append(create_dataframe(spark, PAIRS_SCHEMA, rows), label)
        assert_rows_equal(table.read(), [("007", 1), ("a/b", 2)])


class TestCsv:
    def test_strings_round_trip_unchanged(self, spark, tmp_path):
        rows = [(text, n) for n, text in enumerate(EDGE_CASE_STRINGS)] + [(None, None)]
        write_csv_table(
            create_dataframe(spark, PAIRS_SCHEMA, rows).select("n", "name"),
            f"{tmp_path}/delivery",
        )
        assert_rows_equal(
            read_csv_table(spark, f"{tmp_path}/delivery", PAIRS_SCHEMA), rows
        )

    def test_resolves_columns_by_name_and_skips_missing_optional_files(
        self, spark, tmp_path, caplog
    ):
        (tmp_path / "one.csv").write_text(
            'n,extra.note,name\n2.9,x,a\n-2.9,x,b\nNaN,x,c\n"",x,d\n'
        )
        (tmp_path / "two.csv").write_text("name,n\r\ne,5\r\n")
        df = read_deliveries(
            spark,
            PAIRS_SCHEMA,
            [f"{tmp_path}/one.csv"],
            [f"{tmp_path}/two.csv", f"{tmp_path}/late.csv"],
        )
        assert_rows_equal(df, [("a", 2), ("b", -2), ("c", None), ("d", None), ("e", 5)])
        assert "late.csv is missing" in caplog.text

    def test_reads_files_with_different_column_orders(self, spark, tmp_path):
        (tmp_path / "one.csv").write_text("n,name\n1,2\n")
        (tmp_path / "two [b].csv").write_text("name,n\n3,4\n")
        (tmp_path / "three.csv").write_text('"name","n",extra\n5,6,7\n')
        assert_rows_equal(
            read_csv_table(spark, str(tmp_path), PAIRS_SCHEMA),
            [("2", 1), ("3", 4), ("5", 6)],
        )

    def test_missing_required_file_or_column_raises(self, spark, tmp_path):
        (tmp_path / "short.csv").write_text("name\na\n")
        with pytest.raises(MissingInput):
            read_deliveries(spark, PAIRS_SCHEMA, [f"{tmp_path}/absent.csv"])
        with pytest.raises(MissingColumnError, match="columns n"):
            read_deliveries(spark, PAIRS_SCHEMA, [], [f"{tmp_path}/short.csv"])


class TestPayloads:
    def test_parses_only_single_complete_json_object(self, spark):
        cases = {
            '{"a": [1]}': [1],
            ' {\n"a": [1], "other": {"closed": false}}\n': [1],
            '{"a": [0], "a": [2]}': [2],
            '{"a": [1, {"b": 2}]}': [1, None],
            '{"a": [1, {"b": 2}], "t": 1, "t": 2}': [1, None],
            '{"a": [1]': None,
            '{"a": [1]},"x":1': None,
            '{"a": [1]},{"a": [1]}': None,
            '{"a": [1]},{}],"x":[{"a": [1]}': None,
            '{"a": [1]},{}]}': None,
            "null": None,
            '{"a": [1]} x': None,
            '{"a": [1]}}': None,
            '{"a": [1]}{"a": [1]}': None,
            '[{"a": [1]}]': None,
            '"text"': None,
            '""': None,
        }
        parsed = parse_json_object(F.col("text"), "struct<a: array<int>>")
        df = create_dataframe(spark, "text string", [(text,) for text in cases]).select(
            parsed.isNotNull(), parsed["a"]
        )
        assert collect_tuples(df) == [
            (value is not None, value) for value in cases.values()
        ]

    @pytest.mark.parametrize("block_cells", [1, 7, 100])
    def test_dense_and_sparse_cubes_round_trip(self, spark, monkeypatch, block_cells):
        monkeypatch.setattr(jsonstat, "BLOCK_CELLS", block_cells)
        monkeypatch.setattr(jsonstat, "FEW_CODES", block_cells)
        dimensions = {
            "a.b": {"x": "X", "y": 'Y "ø"'},
            "lone": {"z": "Z"},
            "c": {str(n): f"C{n}" for n in range(15)},
        }
        values = [n / 4 if n % 11 in (3, 4, 7) else None for n in range(30)]
        sparse = {
            str(n): value
            for n, value in reversed(list(enumerate(values)))
            if value is not None
        }
        cells = jsonstat.decode_jsonstat(
            cubes(spark, cube(dimensions, values), cube(dimensions, sparse)),
            spread=block_cells == 7,
        )
        expected = [
            (response_id, n, list(dimensions), *map(list, zip(*categories)), values[n])
            for response_id in (0, 1)
            for n, categories in enumerate(
                itertools.product(*(labels.items() for labels in dimensions.values()))
            )
        ]
        assert_rows_equal(
            cells.select(
                "response_id", "cell", "dimensions", "codes", "labels", "value"
            ),
            expected,
        )

    def test_resolves_labels_for_high_cardinality_dimension(self, spark):
        codes = [f"c{n}" for n in range(40_000)]
        category = {
            "index": codes,
            "label": {code: code.upper() for code in [*codes[:0:-1], "unused"]},
        }
        body = cube(
            {"a": dict.fromkeys(codes)},
            {"39999": 1},
            dimension={"a": {"category": category}},
        )
        cells = jsonstat.decode_jsonstat(cubes(spark, body)).select(
            "cell", "labels", "value"
        )
        assert collect_tuples(cells) == [
            (n, [f"C{n}" if n else "c0"], 1.0 if n == 39_999 else None)
            for n in range(40_000)
        ]

    def test_slice_cube_filters_any_dimension_by_code(self, spark):
        body = cube(
            {"Region": {"n": "North", "s": "South"}, "tid": {"a": "2009", "b": "2010"}},
            [1, 2, 3, 4.50],
        )
        cells = jsonstat.slice_cube(
            cubes(spark, body), {"wages": {"Region": ["s"]}}, since="2010"
        )
        assert collect_tuples(cells.select("year", "industry", "value")) == [
            ("2010", None, "4.5")
        ]

    def test_multiple_categories_without_index_are_invalid(self, spark):
        labels = {"x": "X", "y": "Y"}
        body = cube(
            {"a": labels}, [1, 2], dimension={"a": {"category": {"label": labels}}}
        )
        assert collect_tuples(cubes(spark, body).select("problem")) == [
            ("categories_and_size_disagree",)
        ]


class TestArchive:
    def test_overlapping_batches_do_not_duplicate_or_overwrite_responses(
        self, spark, tmp_path
    ):
        def archive_batch(*payloads):
            rows = [
                (n, "cube", 1, None, timestamp_at(0), 200, body) for n, body in payloads
            ]
            return archive_responses(
                Store(spark, tmp_path),
                create_job_inputs(spark, responses=rows)["responses"],
            )

        archive_batch((1, " ø "), (2, None))
        archive = archive_batch((1, "changed"), (2, None), (3, ""))
        archived_df = archive.read().select("response_id", "body", "body_bytes")
        assert_rows_equal(archived_df, [(1, " ø ", 4), (2, None, None), (3, "", 0)])

    def test_archives_full_file_contents_with_source_paths(self, spark, tmp_path):
        store = Store(spark, tmp_path / "out")
        landing_dir = tmp_path / "landing"
        (landing_dir / "deeper").mkdir(parents=True)
        (landing_dir / "a.json").write_bytes(b'{\r\n"a": 1}\n')
        (landing_dir / "deeper" / "b.json").write_bytes(b"old")
        archive_files(store, str(landing_dir))
        (landing_dir / "deeper" / "b.json").write_bytes(b"new")
        rows = archive_files(store, str(landing_dir)).read().collect()
        archived_files = sorted(
            (os.path.basename(row.source_path), row.body) for row in rows
        )
        assert archived_files == [
            ("a.json", '{\r\n"a": 1}\n'),
            ("b.json", "new"),
            ("b.json", "old"),
        ]


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(MissingInput, match="areas, wage_panel"):
        read_required(spark, tmp_path, "areas", "wage_panel")
