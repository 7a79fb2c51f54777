"""Stream-stream join of two panel feeds that arrive independently."""

from pyspark.sql import DataFrame, SparkSession

from labourpanel.operators.joins import align_panels
from labourpanel.operators.shaping import slice_panel
from labourpanel.sources.inputs import Source, stream_input
from labourpanel.sources.store import OutDir, Store
from labourpanel.streaming.distinct import deduplicate_stream
from labourpanel.streaming.runner import run_stream
from labourpanel.study import FOCUS_INDUSTRY, RATE, SHARE


def stream_align_panels(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    every: str | None = None,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Join focus-industry shares to unemployment rates on area and year, appending matches once both sides arrive."""
    shares = slice_panel(
        stream_input(spark, source, "employment_panel"), industry=focus
    ).select("area", "year", SHARE)
    rates = stream_input(spark, source, "unemployment_panel").select(
        "area", "year", RATE
    )
    joined = align_panels(
        deduplicate_stream(shares.dropna()), deduplicate_stream(rates.dropna())
    )

    store = Store(spark, out_dir)
    path = f"{store.path}/live/aligned_panels"
    run_stream(
        joined.writeStream.format("parquet").option("path", path),
        store,
        "aligned_panels",
        every,
    )
    return spark.read.schema(joined.schema).parquet(path)
