"""Small corpora with a synthetic vocabulary for testing the corpus operators."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

VOCABULARY = [
    "".join(parts)
    for parts in product(
        ("ka", "lo", "mi", "nü", "pe", "ra", "so", "ti", "vé", "zu"), repeat=3
    )
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def generate_words(seed: int, length: int) -> list[str]:
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length
    )


def text(seed: int, length: int = 60) -> str:
    return " ".join(generate_words(seed, length))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID and text, optionally followed by language and source."""
    return create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(*row, "en", "web")[:4] for row in rows]
    )


# Covers null, empty, whitespace-only and very long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (9001, None, None, None),
    (9002, "", "en", None),
    (9003, " \t\n\x0b\x0c\r", None, "web"),
    (9004, "?! …", "de", "web"),
    (9005, "ÀB Ab\u00a0c 𝒳 İ\x00x", "fr", "web"),
    (9006, text(9006, 30_000), "en", "web"),
    (None, text(9007), "en", "web"),
    (None, text(9008), "en", "web"),
    (9009, text(9009), "en", "web"),
    (9009, text(9010), "en", "web"),
    (9011, text(9011), "en", "web"),
    (9011, text(9011), "en", "web"),
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
