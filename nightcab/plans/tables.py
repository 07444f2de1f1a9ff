"""Table-building jobs: subsets, layouts, ingestion, validation, upserts.

Each job writes real tables under the session's shared folder and returns
what it wrote, read back from storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType, TimestampNTZType

from nightcab import schemas
from nightcab.functions.times import EVENING_HOURS, file_month, parse_wallclock
from nightcab.operators import colours, trips as trip_ops
from nightcab.session import small_tasks, work_dir
from nightcab.sources import catalog, fs, tables_io
from nightcab.sources.tables import read_licences, read_monthly_extracts, read_table, table_path


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips")


# --- evening subset --------------------------------------------------------

def materialize_evening_trips(spark: SparkSession, trips: DataFrame, table: str) -> DataFrame:
    """Append the evening trips (pickup 20:00-23:59) to a managed table.

    The table is created when missing; a rerun appends again, so the table
    then holds every row twice.  Returns the table (in a fresh database,
    exactly the rows of this run).
    """
    subset = trip_ops.in_hour_window(trips, *EVENING_HOURS).select(*schemas.TRIP_COLUMNS)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRIP_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    subset.write.mode("append").insertInto(table)
    return spark.table(table)


def evening_trips_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evening yellow trips as a managed table, in a database of this run."""
    db = "nightcab_" + uuid.uuid4().hex[:12]
    catalog.create_database(spark, db, work_dir(spark, "evening_trips_table"))
    return materialize_evening_trips(spark, _trips(spark, base_dir), f"{db}.evening_trips")


# --- time layout -----------------------------------------------------------

TIME_COLUMNS = [
    StructField("pickup_ts", TimestampNTZType()),
    StructField("pickup_date", DateType()),
    StructField("pickup_hour", IntegerType()),
]
TIME_PARTITIONED_SCHEMA = StructType(schemas.TRIP_SCHEMA.fields + TIME_COLUMNS)


def with_time_keys(trips: DataFrame) -> DataFrame:
    ts = parse_wallclock("tpep_pickup_datetime")
    return trips.select(*schemas.TRIP_COLUMNS, ts.alias("pickup_ts")).withColumns(
        {"pickup_date": F.to_date("pickup_ts"), "pickup_hour": F.hour("pickup_ts").cast("int")}
    )


def write_time_partitioned(trips: DataFrame, out_path: str, partitions: int | None = None) -> None:
    """Lay trips out by pickup date, each file sorted by pickup time.

    Range partitioning on (date, time) splits a busy date over several
    tasks instead of sending a whole date to one; each task writes sorted,
    non-overlapping runs.  Rows without a valid time land in the null-date
    partition; a hash as the last key spreads them, too.
    """
    keyed = with_time_keys(trips)
    spread = F.xxhash64("tpep_dropoff_datetime", "pickup_latitude", "pickup_longitude", "total_amount")
    n = partitions or int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        keyed.repartitionByRange(n, "pickup_date", "pickup_ts", spread)
        .sortWithinPartitions("pickup_date", "pickup_ts")
        .write.mode("errorifexists")
        .partitionBy("pickup_date")
        .parquet(out_path)
    )


def read_time_partitioned(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the layout back; a date range prunes to the matching partitions."""
    df = spark.read.schema(TIME_PARTITIONED_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("pickup_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("pickup_date") <= F.lit(end).cast("date"))
    return df.select(*[f.name for f in TIME_PARTITIONED_SCHEMA.fields])


def time_partitioned_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips laid out by pickup date with stored time, date and hour."""
    out = work_dir(spark, "time_partitioned_trips")
    write_time_partitioned(_trips(spark, base_dir), out)
    return read_time_partitioned(spark, out)


# --- catalog ---------------------------------------------------------------

def register_and_analyze(spark: SparkSession, db: str, tables: dict[str, str]) -> DataFrame:
    """Register file tables and gather their statistics into the catalog."""
    rows = []
    for name, path in tables.items():
        qualified = f"{db}.{name}"
        t = catalog.register_external(spark, qualified, path)
        count, size = catalog.compute_stats(spark, qualified)
        rows.append((name, count, len(t.columns), size))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, size_bytes bigint")


def catalog_table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip and licence files as SQL tables, with row counts and sizes."""
    db = "nightcab_catalog_" + uuid.uuid4().hex[:12]
    catalog.create_database(spark, db, work_dir(spark, "catalog_table_stats"))
    names = ["taxi_trips", "green_trips", "licences"]
    return register_and_analyze(spark, db, {n: table_path(base_dir, n) for n in names})


# --- ingestion of both colours --------------------------------------------

INGEST_COLUMNS = [
    "colour", "file_month", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_longitude", "pickup_latitude", "ratecode_id", "store_and_fwd_flag", "dropoff_longitude",
    "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "ehail_fee", "trip_type",
]


def ingest_monthly(yellow: DataFrame, green: DataFrame, out_path: str) -> None:
    """One typed trip table of both colours, partitioned by colour and file month."""
    both = colours.unify(yellow, green).select(*INGEST_COLUMNS)
    with small_tasks(both.sparkSession):
        both.write.mode("errorifexists").partitionBy("colour", "file_month").parquet(out_path)


def _ingested(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    return spark.read.schema(columns).parquet(path).select(*INGEST_COLUMNS)


def ingest_monthly_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest_monthly_trips")
    yellow, green = _trips(spark, base_dir), read_table(spark, base_dir, "green_trips")
    ingest_monthly(yellow, green, out)
    return _ingested(spark, out, colours.unify(yellow, green).select(*INGEST_COLUMNS).schema)


def load_trip_csv_folder(spark: SparkSession, folder: str, year: int = 2015, months: Iterable[int] = range(1, 13),
                         cab_colours: Iterable[str] = ("yellow", "green")) -> DataFrame:
    """The trip table from raw files ``<colour>_tripdata_<yyyy>-<MM>.csv``.

    Months without a file add nothing.  Every header is checked before anything
    is written, so a file that lacks a column stops the job with no table.
    """
    present = set(fs.list_names(spark, folder))
    trips = {"yellow": spark.createDataFrame([], schemas.TRIP_SCHEMA), "green": spark.createDataFrame([], schemas.GREEN_SCHEMA)}
    for colour in cab_colours:
        for name in (f"{colour}_tripdata_{year}-{month:02d}.csv" for month in months):
            if name in present:
                read = read_monthly_extracts(spark, f"{folder}/{name}", colour).withColumn("source_file", F.lit(name))
                trips[colour] = trips[colour].unionByName(read)
    out = work_dir(spark, "load_trip_csv_folder")
    ingest_monthly(trips["yellow"], trips["green"], out)
    return _ingested(spark, out, colours.unify(trips["yellow"], trips["green"]).select(*INGEST_COLUMNS).schema)


def load_licence_csv(spark: SparkSession, path: str) -> DataFrame:
    """The licence table from its CSV export."""
    out = f"{work_dir(spark, 'load_licence_csv')}/licences"
    read_licences(spark, path, fmt="csv").write.mode("errorifexists").parquet(out)
    return read_licences(spark, out)


# --- dedup and validation --------------------------------------------------

def dedup_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct record (nulls equal), with how often it appeared."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def trip_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct trips, stored with how often each appeared."""
    out = work_dir(spark, "trip_dedup")
    distinct = dedup_with_copies(_trips(spark, base_dir).select(*schemas.TRIP_COLUMNS))
    with small_tasks(spark):
        distinct.write.mode("errorifexists").parquet(out)
    return spark.read.schema(distinct.schema).parquet(out)


def quarantine(trips: DataFrame, out_path: str) -> tuple[str, str]:
    """Split trips into a clean table and a quarantine table with reasons.

    One pass writes both: rows go to ``outcome=clean`` or
    ``outcome=quarantine`` partitions of one dataset, each readable as its
    own table.
    """
    reasoned = trip_ops.with_reason(trips.select(*schemas.TRIP_COLUMNS))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    with small_tasks(trips.sparkSession):
        reasoned.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(out_path)
    return f"{out_path}/outcome=clean", f"{out_path}/outcome=quarantine"


REASONED_SCHEMA = StructType(schemas.TRIP_SCHEMA.fields + [StructField("reason", schemas.TRIP_SCHEMA["source_file"].dataType)])


def read_outcome(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], REASONED_SCHEMA)
    return spark.read.schema(REASONED_SCHEMA).parquet(path)


def trip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip with its first failed rule (null when valid), from the two written tables."""
    clean, held = quarantine(_trips(spark, base_dir), work_dir(spark, "trip_quarantine"))
    return read_outcome(spark, clean).unionByName(read_outcome(spark, held))


# --- monthly upsert of cell flows ------------------------------------------

MONTHLY_CELL_SCHEMA = "file_month string, grid_id int, pickups bigint, dropoffs bigint, tip double"


def upsert_monthly_cell_stats(trips: DataFrame, root: str) -> None:
    """Replace the (file month, cell) rows of every month present in ``trips``.

    Each run is committed as one unit partitioned by file month; readers
    take each month from the latest run that covered it, so reprocessing a
    month replaces its rows and other months are untouched.  A row without a
    cell marks every month a run covered, also one that had no night trips.
    """
    spark = trips.sparkSession
    t = trips.withColumn("file_month", file_month("source_file"))
    flows = trip_ops.trip_flows(t, keys=("file_month",)).where((F.col("pickups") > 0) | (F.col("dropoffs") > 0))
    covered = t.select(F.lit(None).cast("int").alias("grid_id"), F.lit(0).cast("bigint").alias("pickups"),
                       F.lit(0).cast("bigint").alias("dropoffs"), F.lit(0.0).alias("tip"), "file_month").distinct()
    rows = flows.select("grid_id", "pickups", "dropoffs", "tip", "file_month").unionByName(covered)
    runs = tables_io.committed_versions(spark, root)
    unit = tables_io.version_name((runs[-1] + 1) if runs else 1)
    tables_io.write_unit(spark, root, unit, rows, partition_by=["file_month"])


def read_monthly_cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every month's rows from the latest run that covered it, read in one scan."""
    latest = {}
    for path in tables_io.committed_paths(spark, root, [u for u in tables_io.committed_units(spark, root) if u.isdigit()]):
        latest.update({name: f"{path}/{name}" for name in fs.list_names(spark, path) if name.startswith("file_month=")})
    latest.pop("file_month=__HIVE_DEFAULT_PARTITION__", None)  # trips of no known month
    if not latest:
        return spark.createDataFrame([], MONTHLY_CELL_SCHEMA)
    stored = StructType(StructType.fromDDL(MONTHLY_CELL_SCHEMA).fields[1:])
    rows = spark.read.schema(stored).parquet(*latest.values()).where(F.col("grid_id").isNotNull())
    month = F.regexp_extract("_metadata.file_path", r"/file_month=([^/]*)/[^/]*$", 1)
    return rows.select(month.alias("file_month"), *stored.names)


def cell_stats_monthly_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and cell night flows, upserted month by month.

    All months are merged, then the earliest month is reprocessed to show a
    rerun replaces rather than adds.
    """
    out = work_dir(spark, "cell_stats_monthly_upsert")
    trips = _trips(spark, base_dir)
    upsert_monthly_cell_stats(trips, out)
    first = trips.select(F.min(file_month("source_file"))).first()[0]
    upsert_monthly_cell_stats(trips.where(file_month("source_file") == F.lit(first)), out)
    return read_monthly_cell_stats(spark, out)


# --- restartable ingestion -------------------------------------------------

def _unit(name: str) -> str:
    """A file's name as one path segment; different names stay different."""
    return name.replace("_", "__").replace("/", "_-")


def pending_files(spark: SparkSession, trips: DataFrame, target: str) -> list[str]:
    """Source files not yet committed to ``target``, in file-month order."""
    committed = set(tables_io.committed_units(spark, target))
    names = [r[0] for r in trips.select("source_file").distinct().collect()]
    names.sort(key=lambda n: (n.rsplit("_", 1)[-1], n))
    return [n for n in names if _unit(n) not in committed]


def ingest_files(spark: SparkSession, trips: DataFrame, target: str, max_files: int | None = None) -> int:
    """Append each pending source file's rows to the target table, one commit per file.

    All pending files are written in one pass over the trips, to fresh folders.
    A file's rows become visible only when its commit marker is written, so it
    lands with all its rows or none; a restart resumes with the files not yet
    committed and never reads or removes a half-written attempt.
    """
    names = pending_files(spark, trips, target)[:max_files]
    if names:
        positions = spark.createDataFrame(list(enumerate(names)), "file_position int, source_file string")
        rows = trips.select(*schemas.TRIP_COLUMNS).join(F.broadcast(positions), "source_file")
        tables_io.write_units(spark, target, [_unit(name) for name in names], rows.select(*schemas.TRIP_COLUMNS, "file_position"), "file_position")
    return len(names)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return tables_io.read_units(spark, target, schemas.TRIP_SCHEMA)


def restartable_trip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest monthly files with a stop after the first file and a restart."""
    target = work_dir(spark, "restartable_trip_ingest")
    trips = _trips(spark, base_dir)
    ingest_files(spark, trips, target, max_files=1)
    ingest_files(spark, trips, target)
    ingest_files(spark, trips, target)
    return read_ingested(spark, target)
