"""Streaming cleaning of venue export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightcab import schemas
from nightcab.operators import venues as venue_ops
from nightcab.sources import fs
from nightcab.streaming.trips import run_available


def clean_export_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                        files_per_batch: int = 1000) -> StreamingQuery:
    """Parse each landed export file and append its clean rows to ``out``.

    The file source records processed files in the checkpoint and the file
    sink commits each batch once, so each file's rows appear exactly once.
    Export files are small, so a batch takes many of those that have landed.
    """
    lines = (
        spark.readStream.schema(schemas.LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing}/*")
    )
    parsed = venue_ops.parse_venue_export(lines).where(F.col("field_count") == 10).select(
        *venue_ops.CLEAN_EXPORT_COLUMNS
    )
    writer = parsed.writeStream.format("parquet").option("path", out).outputMode("append")
    return run_available(writer, checkpoint)


def read_clean_sink(spark: SparkSession, out: str) -> DataFrame:
    if not fs.exists(spark, out):
        return spark.createDataFrame(
            [], "file_name string, line_no bigint, id string, review int, rating double, lat double, long double,"
            " category_names array<string>"
        )
    return spark.read.parquet(out).select(*venue_ops.CLEAN_EXPORT_COLUMNS)
