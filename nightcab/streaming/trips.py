"""Streaming jobs over yellow trip files arriving month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightcab import schemas
from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import parse_wallclock
from nightcab.operators import trips as trip_ops
from nightcab.sources import fs
from nightcab.sources.tables_io import is_committed, read_latest, read_units, version_name, write_unit

FLOW_SCHEMA = "grid_id int, pickups bigint, dropoffs bigint, tip double"


def read_trip_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Trip files landing under ``landing`` (one folder per month, in one or more parts), oldest first."""
    return (
        spark.readStream.schema(schemas.TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(f"{landing}/*")
    )


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything that has landed, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- running night counts ---------------------------------------------------

def night_cell_counts_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                             grid: Grid = DEFAULT_GRID) -> StreamingQuery:
    """Running per-cell night pickups, dropoffs and tips, kept in streaming state.

    The state holds one row per cell, so the complete result is published
    as a new committed unit after every micro-batch; readers take the
    latest, and a replayed batch finds its unit already committed.
    """
    flows = trip_ops.trip_flows(read_trip_stream(spark, landing), grid=grid)

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.where((F.col("pickups") > 0) | (F.col("dropoffs") > 0))
        write_unit(spark, out, version_name(batch_id), result)

    return run_available(flows.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_cell_counts(spark: SparkSession, out: str) -> DataFrame:
    """The complete result published by the latest committed micro-batch."""
    return read_latest(spark, out, FLOW_SCHEMA)


# --- merged per-batch deltas --------------------------------------------------

def cell_stats_upsert_stream(spark: SparkSession, landing: str, checkpoint: str, table: str,
                             grid: Grid = DEFAULT_GRID) -> StreamingQuery:
    """Merge each micro-batch's per-cell night counts into a keyed table.

    Each batch's counts are added to the table and the result is committed
    as the version named by the batch id; a replayed batch whose version is
    already committed is skipped, so no batch is ever added twice.  The
    table holds one row per cell, so each merge rewrites a grid-bounded
    table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        version = version_name(batch_id + 1)
        if is_committed(spark, table, version):
            return
        delta = trip_ops.trip_flows(batch, grid=grid)
        current = read_latest(spark, table, delta.schema)
        merged = (
            current.unionByName(delta)
            .groupBy("grid_id")
            .agg(F.sum("pickups").cast("bigint").alias("pickups"), F.sum("dropoffs").cast("bigint").alias("dropoffs"),
                 F.sum("tip").alias("tip"))
            .where((F.col("pickups") > 0) | (F.col("dropoffs") > 0))
        )
        write_unit(spark, table, version, merged)

    return run_available(read_trip_stream(spark, landing).writeStream.foreachBatch(merge), checkpoint)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, FLOW_SCHEMA)


# --- quarantine -------------------------------------------------------------

def quarantine_stream(spark: SparkSession, landing: str, checkpoint: str, out: str) -> StreamingQuery:
    """Route each trip to the clean or quarantine table as files land.

    The file sink commits each micro-batch atomically in its metadata log,
    so a restarted query neither drops nor duplicates rows.
    """
    reasoned = trip_ops.with_reason(read_trip_stream(spark, landing))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    writer = reasoned.withColumn("outcome", outcome).writeStream.format("parquet").partitionBy("outcome").option(
        "path", out
    ).outputMode("append")
    return run_available(writer, checkpoint)


def read_quarantine_sink(spark: SparkSession, out: str) -> DataFrame:
    cols = [*schemas.TRIP_COLUMNS, "reason"]
    if not fs.exists(spark, out):
        return spark.createDataFrame([], "{}".format(
            ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRIP_SCHEMA.fields) + ", reason string"))
    return spark.read.parquet(out).select(*cols)


# --- hourly event-time windows ----------------------------------------------

WINDOW_LOG_SCHEMA = "window_start timestamp_ntz, grid_id int, pickups bigint, batch_id bigint"


def hourly_pickup_windows_stream(spark: SparkSession, landing: str, checkpoint: str, log: str,
                                 grid: Grid = DEFAULT_GRID, lateness_days: int = 45) -> StreamingQuery:
    """Hourly pickups per cell over event time, as trip files land.

    Each micro-batch counts its own trips per (hour window, cell) and writes
    those partial counts under ``log/counts`` as a committed unit named by
    its batch id; a replayed batch finds its unit already committed, so a
    restart never counts a file twice.  Late-reported trips add to their
    window however late they are, and ``read_windows`` sums the counts.

    The batch also advances an event-time horizon (the latest window seen)
    and emits, under ``log/closed``, every window whose end plus the
    lateness allowance passed the horizon during this batch, with its count
    so far: the windows that can no longer change.  Only the newly closed
    time range of the log is read.
    """
    allowance = F.expr(f"INTERVAL {int(lateness_days)} DAYS 1 HOURS")

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        unit = version_name(batch_id)
        ts = parse_wallclock("tpep_pickup_datetime")
        scoped = batch.where(grid.contains(*trip_ops.PICKUP)).select(
            F.date_trunc("hour", ts).alias("window_start"), grid.cell(*trip_ops.PICKUP).alias("grid_id")
        ).where(F.col("window_start").isNotNull())
        counts = scoped.groupBy("window_start", "grid_id").agg(F.count(F.lit(1)).alias("pickups"))
        write_unit(spark, f"{log}/counts", unit, counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

        # Everything below is recomputed identically if the batch is replayed.
        before = _horizon(spark, log, below=unit)
        newest = read_units(spark, f"{log}/counts", WINDOW_LOG_SCHEMA).where(F.col("batch_id") == batch_id).agg(
            F.max("window_start")
        ).first()[0]
        known = [h for h in (before, newest) if h is not None]
        after = max(known) if known else None
        if after is not None and not is_committed(spark, f"{log}/closed", unit):
            closing = read_windows(spark, log).where(F.col("window_start") + allowance <= F.lit(after))
            if before is not None:
                closing = closing.where(F.col("window_start") + allowance > F.lit(before))
            write_unit(spark, f"{log}/closed", unit, closing)
        if after is not None:
            marker = f"{log}/_horizons/{unit}_{after:%Y%m%d%H%M%S}"
            if not fs.exists(spark, marker):
                fs.write_text(spark, marker, "")

    return run_available(read_trip_stream(spark, landing).writeStream.foreachBatch(log_batch), checkpoint)


def _horizon(spark: SparkSession, log: str, below: str):
    """Latest window start seen by the batches before ``below``."""
    import datetime as dt

    stamps = [n.rsplit("_", 1)[1] for n in fs.list_names(spark, f"{log}/_horizons")
              if not n.endswith(".tmp") and n.rsplit("_", 1)[0] < below]
    return max((dt.datetime.strptime(x, "%Y%m%d%H%M%S") for x in stamps), default=None)


def read_windows(spark: SparkSession, log: str) -> DataFrame:
    """Pickups of every (window, cell), summed over the logged micro-batches."""
    entries = read_units(spark, f"{log}/counts", WINDOW_LOG_SCHEMA)
    return entries.groupBy("window_start", "grid_id").agg(F.sum("pickups").cast("bigint").alias("pickups"))


def closed_windows(spark: SparkSession, log: str) -> DataFrame:
    """The windows emitted as closed so far, each once, with the count at closing."""
    return read_units(spark, f"{log}/closed", "window_start timestamp_ntz, grid_id int, pickups bigint")
