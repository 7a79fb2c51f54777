"""Deduplication and change detection for refetched and revised data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.functions.parsing import ANNUAL_AVERAGE, MONTHS

OBSERVATION_KEY = ("series_id", "year", "period")
CUBE_KEY = ("area_id", "dataset")

# A *packed row* holds these periods for one series and year, with one array each for ``fetched_at``, ``value`` and
# ``action``. Any other period code gets its own packed row and uses the first slot.
PACKED_PERIODS = (*MONTHS, ANNUAL_AVERAGE)
PACKED_ROW_KEY = ("series_id", "year", "first_period")

KEPT = "kept"
INSERTED = "inserted"


def latest_fetch(condition: Column | None = None) -> Column:
    """Aggregate to the ``(fetched_at, value)`` of the latest fetch, breaking ties by greatest value, nulls last.

    A plain ``max`` supports partial aggregation before the shuffle and does not depend on row order.
    """
    version = F.struct("fetched_at", "value")
    return F.max(version if condition is None else F.when(condition, version))


def pack_latest_values(observations: DataFrame) -> DataFrame:
    """Build packed rows with each observation's latest ``fetched_at`` and ``value``, as in :func:`latest_fetch`.

    A hash aggregate first combines each fetch into one row, so individual observations are never sorted or shuffled.
    """
    position = F.array_position(F.lit(list(PACKED_PERIODS)), F.col("period"))
    slots = range(len(PACKED_PERIODS))
    first_period = F.when(position > 0, PACKED_PERIODS[0]).otherwise(F.col("period"))
    indexed = observations.withColumns(
        {
            "first_period": first_period,
            "slot": F.greatest(position - 1, F.lit(0)).cast("int"),
        }
    )
    fetches = indexed.groupBy(*PACKED_ROW_KEY, "fetched_at").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("slot"))).alias("filled"),
        *(
            F.max(F.when(F.col("slot") == slot, F.col("value"))).alias(f"value_{slot}")
            for slot in slots
        ),
    )
    # A null fetch timestamp sorts before all others.
    fetch_micros = F.coalesce(F.unix_micros("fetched_at"), F.lit(-(1 << 63)))
    return fetches.groupBy(*PACKED_ROW_KEY).agg(
        F.bit_or("filled").alias("filled"),
        F.array(
            *(F.max(F.when(_is_filled(slot), F.col("fetched_at"))) for slot in slots)
        ).alias("fetched_at"),
        F.array(
            *(
                F.max_by(f"value_{slot}", F.when(_is_filled(slot), fetch_micros))
                for slot in slots
            )
        ).alias("value"),
    )


def _is_filled(slot: Column | int) -> Column:
    """Check whether a packed row has an observation in ``slot``. ``filled`` is a bitmask with one bit per slot."""
    return F.bit_get("filled", F.lit(slot)) == 1


def explode_observations(packed_df: DataFrame) -> DataFrame:
    """Explode packed rows into one row per observation. ``action`` is ``kept`` if no batch has changed it yet."""
    slot = F.col("slot")
    exploded = packed_df.select(
        "*", F.posexplode(F.lit(list(PACKED_PERIODS))).alias("slot", "period")
    )
    return exploded.filter(_is_filled(slot)).select(
        "series_id",
        "year",
        F.when(slot == 0, F.col("first_period"))
        .otherwise(F.col("period"))
        .alias("period"),
        F.get("value", slot).alias("value"),
        F.get("fetched_at", slot).alias("fetched_at"),
        F.coalesce(F.get("action", slot), F.lit(KEPT)).alias("action"),
    )


def collect_latest_by_year(
    observations: DataFrame, periods: Sequence[str] = MONTHS
) -> DataFrame:
    """Return one row per series and year, with an array of each period's ``latest`` fetch (null if there is none).

    For yearly processing this needs a single shuffle, of about a sixth of the bytes of one row per observation.
    """
    indexed = observations.filter(F.col("period").isin(*periods))
    indexed = indexed.withColumn(
        "slot", F.array_position(F.lit(list(periods)), F.col("period"))
    )
    latest_per_slot = (
        latest_fetch(F.col("slot") == slot) for slot in range(1, len(periods) + 1)
    )
    return indexed.groupBy("series_id", "year").agg(
        F.array(*latest_per_slot).alias("latest")
    )


def with_month_totals(yearly: DataFrame) -> DataFrame:
    """Add the twelve months' exact ``total`` and non-null count (``figures``) to :func:`collect_latest_by_year` rows."""
    values = [F.col("latest")[month]["value"] for month in range(len(MONTHS))]
    value_count = sum(value.isNotNull().cast("int") for value in values)
    return yearly.withColumns(
        {
            "total": sum(F.coalesce(value, F.lit(0)) for value in values),
            "figures": value_count,
        }
    )


def month_mean() -> Column:
    """Return the unweighted mean of a :func:`with_month_totals` row, or null if it has no values."""
    return F.try_divide(F.col("total").cast("double"), "figures")


def explode_periods(yearly: DataFrame) -> DataFrame:
    """Explode :func:`collect_latest_by_year` into one row per fetched period: its 1-based ``month`` and ``value``."""
    periods = yearly.select("*", F.posexplode("latest").alias("slot", "fetch")).filter(
        F.col("fetch").isNotNull()
    )
    return periods.select(
        *yearly.drop("latest").columns,
        (F.col("slot") + 1).alias("month"),
        "fetch.value",
    )


def detect_observation_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the latest incoming values into the stored packed rows, and return only the changed rows to upsert.

    Observations that are new or strictly newer than the stored version get a new ``action``; the rest are unchanged.
    """
    array_cols = ("fetched_at", "value", "action")
    existing = stored.select(
        *PACKED_ROW_KEY,
        *(F.col(name).alias(f"stored_{name}") for name in ("filled", *array_cols)),
    )

    def classify_change(fetched_at: Column, slot: Column) -> Column:
        stored_at = F.get("stored_fetched_at", slot)
        is_unchanged = F.get("value", slot).eqNullSafe(F.get("stored_value", slot))
        update_action = F.when(is_unchanged, "confirmed").otherwise("revised")
        return F.when(fetched_at.isNotNull() & stored_at.isNull(), INSERTED).when(
            fetched_at > stored_at, update_action
        )

    def merge_array(name: str) -> Column:
        def merge_element(action: Column, slot: Column) -> Column:
            return F.when(action.isNull(), F.get(f"stored_{name}", slot)).otherwise(
                F.get(name, slot)
            )

        return F.transform("action", merge_element).alias(name)

    filled_mask = F.col("filled").bitwiseOR(F.coalesce("stored_filled", F.lit(0)))
    return (
        incoming.join(existing, list(PACKED_ROW_KEY), "left")
        .withColumn("action", F.transform("fetched_at", classify_change))
        .filter(F.exists("action", F.isnotnull))
        .select(
            *PACKED_ROW_KEY, filled_mask.alias("filled"), *map(merge_array, array_cols)
        )
    )


def revision_summary(observations: DataFrame) -> DataFrame:
    """Count the refetched and revised observations per series, and summarise the size of the revisions."""
    earliest = F.max(F.struct((-F.unix_micros("fetched_at")).alias("age"), "value"))
    versions = observations.groupBy(*OBSERVATION_KEY).agg(
        latest_fetch().alias("latest"), earliest.alias("earliest")
    )
    revision = F.nullif(F.col("latest.value") - F.col("earliest.value"), F.lit(0))
    return versions.groupBy("series_id").agg(
        F.count("*").alias("observations"),
        F.count_if(F.unix_micros("latest.fetched_at") != -F.col("earliest.age")).alias(
            "refetched"
        ),
        F.count(revision).alias("revised"),
        F.try_divide(F.sum(revision).cast("double"), F.count(revision)).alias(
            "mean_revision"
        ),
        F.max(F.abs(revision)).cast("double").alias("max_abs_revision"),
    )


def get_latest_cubes(valid_responses: DataFrame) -> DataFrame:
    """Return the ``newest`` response per area and dataset, by fetch time then highest id. No payload is shuffled."""
    return valid_responses.groupBy(*CUBE_KEY).agg(
        F.max(F.struct("fetched_at", "response_id", "cells")).alias("newest")
    )


def resolve_snapshot_actions(
    stored: DataFrame, valid_responses: DataFrame
) -> DataFrame:
    """Determine per area and dataset whether the latest cube is inserted, replaces the stored cells, or is stale.

    ``stored`` has each existing cube's latest fetch time (``stored_at``) and cell count (``stored_cells``).
    """
    is_new = F.col("stored_at").isNull()
    is_replacement = F.col("newest.fetched_at") > F.col("stored_at")
    use_incoming = is_new | is_replacement
    return stored.join(
        get_latest_cubes(valid_responses), list(CUBE_KEY), "full"
    ).select(
        *CUBE_KEY,
        F.when(is_new, INSERTED)
        .when(is_replacement, "replaced")
        .otherwise(KEPT)
        .alias("action"),
        F.when(use_incoming, F.col("newest.response_id")).alias("response_id"),
        F.when(use_incoming, F.col("newest.fetched_at"))
        .otherwise(F.col("stored_at"))
        .alias("fetched_at"),
        F.when(use_incoming, F.col("newest.cells"))
        .otherwise(F.col("stored_cells"))
        .alias("cells"),
        F.when(is_replacement, F.col("stored_cells"))
        .otherwise(0)
        .alias("cells_removed"),
    )
