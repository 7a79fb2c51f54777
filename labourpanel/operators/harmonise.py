"""Harmonise industry names, measure labels, currencies and workforce totals across agencies."""

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.functions.exact import ExactFraction
from labourpanel.functions.units import percent_of

AMBIGUOUS_SEPARATOR = " or "


def harmonise_labels(df: DataFrame, label_col: str, crosswalk: DataFrame) -> DataFrame:
    """Add each agency label's canonical ``industry`` name and a ``mapped`` flag. Unmapped labels pass through."""
    mapping = crosswalk.select(
        F.col("label").alias(label_col), F.col("industry").alias("listed")
    )
    joined = df.join(mapping, label_col, "left")
    harmonised = joined.withColumns(
        {
            "mapped": F.col("listed").isNotNull(),
            "industry": F.coalesce("listed", label_col),
        }
    )
    return harmonised.drop("listed")


def classify_measures(label: Column, keywords: Mapping[str, Sequence[str]]) -> Column:
    """Match a label to measures by keyword, ignoring case. Multiple matches are joined by ``AMBIGUOUS_SEPARATOR``."""
    patterns = {
        name: "|".join(re.escape(word.lower()) for word in words)
        for name, words in keywords.items()
    }
    return F.concat_ws(
        AMBIGUOUS_SEPARATOR,
        *(
            F.when(F.lower(label).rlike(pattern), name)
            for name, pattern in patterns.items()
        )
    )


def _lookup(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: list[str],
    value_col: str,
    default: Decimal | None,
) -> DataFrame:
    joined = df.join(lookup_table.select(*join_keys, value_col), join_keys, "left")
    return (
        joined
        if default is None
        else joined.withColumn(value_col, F.coalesce(value_col, F.lit(default)))
    )


def ppp_convert(
    df: DataFrame,
    ppp_factors: DataFrame,
    local_amount: ExactFraction,
    default: Decimal | None = None,
) -> DataFrame:
    """Add the packed fraction ``dollars``: the local amount divided by the PPP factor for its country and year."""
    joined = _lookup(df, ppp_factors, ["country", "year"], "factor", default)
    return joined.withColumn(
        "dollars", (local_amount / ExactFraction.of(joined, "factor")).pack()
    ).drop("factor")


def share_of_external_total(
    df: DataFrame,
    totals: DataFrame,
    headcount_thousands: ExactFraction,
    default: Decimal | None = None,
) -> DataFrame:
    """Join ``total_thousands`` on area id and year, and add ``share``, the headcount as a percentage of it."""
    joined = _lookup(df, totals, ["area_id", "year"], "total_thousands", default)
    return joined.withColumn(
        "share",
        percent_of(
            headcount_thousands, ExactFraction.of(joined, "total_thousands")
        ).pack(),
    )


def _split_into_segments(
    texts: DataFrame, length: Column, shift: Column, num_segments: int
) -> DataFrame:
    """Split ``text`` into ``num_segments`` segments, using boundaries for a label of ``length`` offset by ``shift``."""
    df = texts.withColumn("length", length).withColumn("shift", shift)
    df = df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 1)))
    )
    start, end = (
        F.floor((F.col("piece") + offset) * F.col("length") / num_segments)
        for offset in (0, 1)
    )
    substr_start = start + F.col("shift") + 1
    return (
        df.filter(substr_start > 0)
        .withColumn("part", F.col("text").substr(substr_start, end - start))
        .drop("shift")
    )


def suggest_labels(
    labels: DataFrame, crosswalk: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Suggest an industry per ``label`` from its nearest crosswalk match within ``max_distance`` edits, ignoring case.

    Avoids a cross join with the crosswalk. When a crosswalk label is split into ``max_distance + 1`` segments, that
    many edits leave at least one intact, shifted by at most ``max_distance`` positions. Joining on segments therefore
    finds every match within the threshold (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    offsets = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    length = F.length("text")
    reference_labels = crosswalk.select(
        F.col("label").alias("listed"), "industry", F.lower("label").alias("text")
    )
    segment_index = _split_into_segments(
        reference_labels, length, F.lit(0), max_distance + 1
    ).withColumnRenamed("text", "listed_text")
    candidate_lengths = F.explode(F.transform(offsets, lambda offset: length + offset))
    query_labels = labels.select("label", F.lower("label").alias("text"))
    probes = _split_into_segments(
        query_labels, candidate_lengths, F.explode(offsets), max_distance + 1
    )

    distance = F.levenshtein("text", "listed_text", max_distance)
    matches = (
        probes.join(segment_index, ["length", "piece", "part"])
        .filter(distance >= 0)
        .withColumn("distance", distance)
    )
    best_matches = matches.groupBy("label").agg(
        F.min(F.struct("distance", "listed", "industry")).alias("nearest")
    )
    return best_matches.select(
        "label",
        F.col("nearest.industry").alias("suggested_industry"),
        "nearest.distance",
    )
