"""JSON response parsing shared by both agency feeds, including detection of HTTP errors and malformed bodies."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# The field name is random so that a response body cannot forge the end of its envelope.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse text into a struct with the given schema, returning null unless it is exactly one well-formed JSON object.

    Spark's parsers stop at the first complete value and ignore trailing content, so the text is wrapped in an array
    ending in a sentinel, which is the second and last element only if the text is a single value. ``from_json`` is
    faster, but cannot distinguish malformed JSON from a field type mismatch. Records it rejects are reparsed as
    variants, which fails on malformed JSON and reads mismatched fields as null.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = StructType.fromDDL(schema).add(_SENTINEL, "boolean").simpleString()
    envelope_schema = f"struct<{_SENTINEL}: array<{element_schema}>, rejected: string>"
    fallback = F.try_variant_get(F.try_parse_json(envelope), "$", envelope_schema)
    # Single-element arrays bind each result to a lambda variable, so reading multiple fields does not reparse it.
    typed = F.array(F.from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS))
    parsed = F.transform(
        typed,
        lambda record: F.when(record["rejected"].isNull(), record).otherwise(fallback),
    )

    def unwrap_envelope(record: Column) -> Column:
        is_single_value = (F.array_size(record[_SENTINEL]) == 2) & F.get(
            record[_SENTINEL], 1
        )[_SENTINEL]
        return F.when(
            is_single_value, F.get(record[_SENTINEL], 0).dropFields(_SENTINEL)
        )

    return F.transform(parsed, unwrap_envelope)[0]


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a single-row generator, which stops Catalyst from inlining it into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def parse_responses(responses: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with the parsed ``document`` and a ``problem`` column, which is null on success.

    Also allows duplicate keys in variants for the session, as JSON does, unless that option is already set.
    """
    conf = responses.sparkSession.conf
    conf.set(ALLOW_DUPLICATE_KEYS_CONF, conf.get(ALLOW_DUPLICATE_KEYS_CONF, "true"))
    is_http_ok = F.col("http_status").eqNullSafe(200)
    parsed = compute_once(
        responses,
        "document",
        F.when(is_http_ok, parse_json_object(F.col("body"), schema)),
    )
    problem = F.when(~is_http_ok, HTTP_ERROR).when(
        F.col("document").isNull(), UNREADABLE
    )
    return parsed.withColumn("problem", problem).drop("body")
