"""Positional slicing of an ordered table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcab.session import work_dir


def with_positions(df: DataFrame, order: list[str], partitions: int | None = None,
                   start: int = 0, end: int | None = None) -> DataFrame:
    """Adds ``position``: the 0-based rank of each row in ``order``.

    Rows are range-partitioned on the order keys plus a per-row tiebreaker,
    so even a key shared by a large share of all rows spreads over several
    ranges; each range numbers its own rows, and a tiny per-range count
    table turns local numbers into global ones.  The ranges are written once
    and both read from there: the borders come from a sample, which a second
    partitioning would draw anew.  Rows equal in the order keys take
    consecutive positions in an unspecified order.  With ``start`` and ``end``
    only the ranges that hold such positions are read.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, "_tie"]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .withColumn("_range", F.spark_partition_id())
    )
    path = work_dir(spark, "positions")
    ranged.write.mode("errorifexists").partitionBy("_range").parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*keys)) - 1)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    offsets = offsets.where(F.col("_offset") + F.col("_n") > start)
    if end is not None:
        offsets = offsets.where(F.col("_offset") < end)
    offsets = offsets.select("_range", "_offset")
    # One row per range partition: a bound fixed by the partition count.
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_offset", "_tie"
    )


def slice_rows(df: DataFrame, order: list[str], start: int = 0, end: int = 2999) -> DataFrame:
    """Rows with ``start <= position < end`` in ``order`` (end exclusive)."""
    return with_positions(df, order, start=start, end=end).where((F.col("position") >= start) & (F.col("position") < end))
