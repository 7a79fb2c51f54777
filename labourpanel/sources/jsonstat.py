"""Parse the cube feed: decode JSON-stat 2.0 documents of any shape into one row per cell.

Each document is parsed once into its ``axes`` (per dimension: name, codes, labels and stride). Cells are numbered
in row-major order, so cell ``n`` has category ``n div stride % size`` on each axis. Documents are never shuffled.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.functions.arrays import count_below
from labourpanel.functions.parsing import parse_double
from labourpanel.sources.payloads import compute_once, parse_responses

FEED = "cube"
RESPONSE = ("response_id", "area_id", "dataset", "fetched_at")

# ``index`` and ``value`` are variants because each may be either a JSON array or an object.
DOCUMENT = """struct<
    id: array<string>,
    size: array<double>,
    dimension: map<string, struct<category: struct<index: variant, label: map<string, string>>>>,
    value: variant
>"""

# Lowercase names that agencies use for the time dimension.
TIME_NAMES = ("tid", "year", "time")

# Maps each label column of a raw annual table to its source dimension.
LABEL_COLUMNS = {
    "sex": "Sex",
    "age": "Age",
    "industry": "Industry",
    "contents": "Contents",
}

# Expand cubes in blocks of this many cells, since a small sparse document can describe a very large cube.
BLOCK_CELLS = 8192

# Up to this many codes, per-code label lookups are faster than a map merge. Both produce the same labels.
FEW_CODES = 64

Selections = Mapping[str, Mapping[str, Sequence[str]]]
"""Category codes to keep, by dataset and dimension. Unlisted dimensions are not filtered."""


def _product(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(1.0), operator.mul).try_cast("bigint")


def _sort_by_position(entries: Column, position_field: str, item_field: str) -> Column:
    """Convert map entries to ``(position, item)`` structs, sorted by position."""

    def to_struct(entry: Column) -> Column:
        return F.struct(
            entry[position_field].try_cast("bigint").alias("position"),
            entry[item_field].alias("item"),
        )

    return F.sort_array(F.transform(entries, to_struct))


def _extract_codes(category: Column, need_positions: bool) -> Column:
    index_array = F.try_variant_get(category["index"], "$", "array<string>")
    index_entries = F.map_entries(
        F.try_variant_get(category["index"], "$", "map<string, bigint>")
    )
    label_keys = F.coalesce(F.map_keys(category["label"]), F.array())
    fallback_codes = (
        F.when(F.array_size(label_keys) <= 1, label_keys)
        if need_positions
        else label_keys
    )
    return F.coalesce(
        index_array,
        _sort_by_position(index_entries, "value", "key")["item"],
        fallback_codes,
    )


def _resolve_labels(codes: Column, label_map: Column) -> Column:
    """Return each code's label, falling back to the code.

    A lookup scans the whole map, so long code lists use a map merge instead.
    """

    def merge(code: Column, position: Column, raw_label: Column) -> Column:
        label = F.coalesce(raw_label, code)
        return F.when(
            position.isNotNull(),
            F.struct(position.alias("position"), label.alias("item")),
        )

    positions = F.map_from_arrays(codes, F.sequence(F.lit(1), F.array_size(codes)))
    merged = F.sort_array(
        F.array_compact(F.map_values(F.map_zip_with(positions, label_map, merge)))
    )["item"]
    looked_up = F.transform(
        codes, lambda code: F.coalesce(F.try_element_at(label_map, code), code)
    )
    keys_valid = F.array_size(F.array_distinct(F.array_compact(codes))) == F.array_size(
        codes
    )
    return F.when(
        (F.array_size(codes) > FEW_CODES) & label_map.isNotNull() & keys_valid, merged
    ).otherwise(looked_up)


def _parse_axes(document: Column, need_positions: bool) -> Column:
    sizes = document["size"]

    def parse_dimension(name: Column) -> Column:
        category = F.try_element_at(document["dimension"], name)["category"]
        codes = F.when(category.isNotNull(), _extract_codes(category, need_positions))
        return F.struct(
            name.alias("name"),
            codes.alias("codes"),
            category["label"].alias("wordings"),
        )

    def build_axis(dimension: Column, index: Column) -> Column:
        name = dimension["name"]
        codes = dimension["codes"]
        labels = _resolve_labels(codes, dimension["wordings"])
        stride = _product(F.slice(sizes, index + 2, F.array_size(sizes)))
        return F.struct(
            name.alias("name"),
            codes.alias("codes"),
            labels.alias("labels"),
            stride.alias("stride"),
        )

    return F.transform(F.transform(document["id"], parse_dimension), build_axis)


def parse_cubes(responses: DataFrame, need_positions: bool = True) -> DataFrame:
    """Return one row per cube response with its ``axes``, number of ``cells``, values and ``problem`` (null if valid).

    Values are kept as strings, in either the ``dense`` array or the position-sorted ``sparse`` entries.
    A dimension with multiple categories but no index has no positions, and is invalid if ``need_positions`` is set.
    """
    document = F.col("document")
    sparse_entries = F.map_entries(
        F.try_variant_get(document["value"], "$", "map<string, string>")
    )
    layout = F.struct(
        _parse_axes(document, need_positions).alias("axes"),
        document["size"].alias("sizes"),
        _product(document["size"]).alias("cells"),
        F.try_variant_get(document["value"], "$", "array<string>").alias("dense"),
        _sort_by_position(sparse_entries, "key", "value").alias("sparse"),
    )
    parsed = parse_responses(responses.filter(F.col("feed") == FEED), DOCUMENT)
    cubes = compute_once(parsed, "layout", layout).select(
        *RESPONSE, "problem", "layout.*"
    )

    category_counts = F.transform(
        "axes", lambda axis: F.array_size(axis["codes"]).cast("double")
    )
    positions = F.col("sparse.position")
    in_range = F.filter(
        F.array_distinct(positions),
        lambda position: position.between(0, F.col("cells") - 1),
    )
    values_match_size = (F.array_size("dense") == F.col("cells")) | (
        F.array_size(in_range) == F.array_size(positions)
    )
    checks = {
        "id_and_size_disagree": F.array_size("axes") == F.array_size("sizes"),
        "categories_and_size_disagree": category_counts == F.col("sizes"),
        "values_and_size_disagree": values_match_size,
    }
    failures = (
        F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    )
    return cubes.withColumn("problem", F.coalesce("problem", *failures)).drop("sizes")


def flag_cubes(cubes: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``problem`` to ``reason`` where the condition holds, preserving any existing problem."""
    return cubes.withColumn("problem", F.coalesce("problem", F.when(condition, reason)))


def filter_valid_cubes(cubes: DataFrame) -> DataFrame:
    return cubes.filter(F.col("problem").isNull())


def filter_rejected_cubes(cubes: DataFrame) -> DataFrame:
    return cubes.filter(F.col("problem").isNotNull()).select(
        *RESPONSE, F.col("problem").alias("reason")
    )


def time_axis() -> Column:
    """Return the first axis whose name is in ``TIME_NAMES`` (case-insensitive), or null if there is none."""
    return F.get(
        F.filter("axes", lambda axis: F.lower(axis["name"]).isin(*TIME_NAMES)), 0
    )


def _find_axis(name: str) -> Column:
    return F.get(F.filter("axes", lambda axis: axis["name"] == name), 0)


def _cell_category(axis: Column, field: str, cell: Column) -> Column:
    """Return a cell's entry in the ``codes`` or ``labels`` of an axis."""
    position = F.call_function("div", cell, axis["stride"]) % F.array_size(axis[field])
    return F.get(axis[field], position.cast("int"))


def _split_into_blocks(cubes: DataFrame, spread: bool = False) -> DataFrame:
    """Split valid cubes into blocks of consecutive cells, with the values in ``figures`` starting at ``first_cell``."""

    def build_block(start: Column) -> Column:
        # Nulls sort first, so this search key precedes any entry at the same position.
        low, high = (
            count_below(
                F.col("sparse"),
                F.struct(
                    bound.alias("position"), F.lit(None).cast("string").alias("item")
                ),
            )
            for bound in (start, start + BLOCK_CELLS)
        )
        dense = F.slice("dense", (start + 1).try_cast("int"), BLOCK_CELLS).alias(
            "listed"
        )
        return F.struct(
            start.alias("first_cell"),
            dense,
            F.slice("sparse", low + 1, high - low).alias("entries"),
        )

    starts = F.when(
        F.col("cells") > 0, F.sequence(F.lit(0), F.col("cells") - 1, F.lit(BLOCK_CELLS))
    )
    blocks = filter_valid_cubes(cubes).select(
        *RESPONSE, "axes", "cells", F.inline(F.transform(starts, build_block))
    )
    if spread:
        num_partitions = int(
            cubes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks = blocks.repartition(num_partitions, "response_id", "first_cell")
    first_cell = F.col("first_cell")
    entries = F.col("entries")
    end = F.least(first_cell + BLOCK_CELLS, F.col("cells"))

    def build_null_padding(index: Column, previous_position: Column) -> Column:
        gap_size = (
            F.coalesce(F.get(entries, index)["position"], end) - previous_position - 1
        )
        return F.array_repeat(F.lit(None).cast("string"), gap_size.cast("int"))

    def pad_entry(entry: Column, index: Column) -> Column:
        return F.concat(
            F.array(entry["item"]), build_null_padding(index + 1, entry["position"])
        )

    densified = F.concat(
        build_null_padding(F.lit(0), first_cell - 1),
        F.flatten(F.transform(entries, pad_entry)),
    )
    values = F.when(entries.isNotNull(), densified).otherwise(F.col("listed"))
    return blocks.select(*RESPONSE, "axes", "first_cell", values.alias("figures"))


def decode_jsonstat(cubes: DataFrame, spread: bool = False) -> DataFrame:
    """Return one row per ``cell``, with the cube's ``dimensions`` and the cell's ``codes``, ``labels`` and ``value``.

    ``spread`` first repartitions each cube's blocks across all tasks, which helps when a single cube is very large.
    """

    def decode_cell(raw_value: Column, offset: Column) -> Column:
        cell = F.col("first_cell") + offset
        return F.struct(
            cell.alias("cell"),
            F.transform("axes", lambda axis: _cell_category(axis, "codes", cell)).alias(
                "codes"
            ),
            F.transform(
                "axes", lambda axis: _cell_category(axis, "labels", cell)
            ).alias("labels"),
            parse_double(raw_value).alias("value"),
        )

    cells = F.inline(F.transform("figures", decode_cell))
    return _split_into_blocks(cubes, spread).select(
        *RESPONSE, F.col("axes.name").alias("dimensions"), cells
    )


def slice_cube(
    cubes: DataFrame, selections: Selections | None = None, since: str | None = None
) -> DataFrame:
    """Flatten cells into a raw annual table: one label column per known dimension, ``year`` and a string ``value``.

    ``selections`` keeps only the listed datasets and codes. ``since`` is an inclusive lower bound on the time label,
    compared as a string. Axes are looked up once per block, so the per-cell work runs as plain generated code.
    """
    filter_dims = sorted(
        {dimension for filters in (selections or {}).values() for dimension in filters}
    )
    axes = {
        column: _find_axis(dimension) for column, dimension in LABEL_COLUMNS.items()
    } | {"year": time_axis()}
    blocks = _split_into_blocks(cubes).withColumns(
        axes | {f"axis_{n}": _find_axis(name) for n, name in enumerate(filter_dims)}
    )
    cells = blocks.select("*", F.posexplode_outer("figures").alias("offset", "value"))
    cell = F.col("first_cell") + F.col("offset")

    if selections is not None:
        cell_codes = {
            name: _cell_category(F.col(f"axis_{n}"), "codes", cell)
            for n, name in enumerate(filter_dims)
        }
        is_selected = F.lit(False)
        for dataset, filters in selections.items():
            conditions = (
                cell_codes[dimension].isin(*allowed_codes)
                for dimension, allowed_codes in filters.items()
            )
            is_selected |= reduce(
                operator.and_, conditions, F.col("dataset") == dataset
            )
        cells = cells.filter(is_selected)

    labels = (
        _cell_category(F.col(column), "labels", cell).alias(column) for column in axes
    )
    rows = cells.select(*RESPONSE, cell.alias("cell"), *labels, "value")
    return rows if since is None else rows.filter(F.col("year") >= since)


def cube_categories(cubes: DataFrame) -> DataFrame:
    """Return one row per distinct ``dimension``, ``code`` and ``label`` in each valid response."""

    def extract_categories(axis: Column) -> Column:
        def build_category(code: Column, label: Column) -> Column:
            return F.struct(
                axis["name"].alias("dimension"),
                code.alias("code"),
                label.alias("label"),
            )

        return F.zip_with(axis["codes"], axis["labels"], build_category)

    return filter_valid_cubes(cubes).select(
        *RESPONSE,
        F.inline(F.array_distinct(F.flatten(F.transform("axes", extract_categories)))),
    )


def with_empty_cubes(cells: DataFrame, cubes: DataFrame) -> DataFrame:
    """Add a placeholder row with a null ``cell`` for each empty cube, so it can still replace a stored cube."""
    empty_cubes = (
        filter_valid_cubes(cubes).filter(F.col("cells") == 0).select(*RESPONSE)
    )
    return cells.unionByName(empty_cubes, allowMissingColumns=True)
