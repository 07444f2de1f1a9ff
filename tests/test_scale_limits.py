"""Cases that only show once tables, counts or fields grow."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightcab import session
from nightcab.functions.times import WALLCLOCK_PATTERN
from nightcab.operators import  venues as venue_ops
from nightcab.operators.positions import slice_rows, with_positions
from nightcab.operators.venues import csv_field_count
from nightcab.plans import models, tables, trip_reports, venues
from nightcab.session import work_dir
from nightcab.sources import fs


def test_positions_are_dense_on_a_large_table(spark):
    n = 300_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.repeat(F.lit("x"), 60).alias("payload"))
    rows = with_positions(df, ["k"], partitions=8)
    got = rows.agg(F.count("*"), F.countDistinct("position"), F.count_if(F.col("position") != F.col("k")), F.min(F.length("payload"))).first()
    assert tuple(got) == (n, n, 0, 60)
    assert sorted(r.k for r in slice_rows(df, ["k"], 1000, 1010).collect()) == list(range(1000, 1010))
    assert with_positions(df.limit(0), ["k"]).count() == 0


def test_long_quoted_fields_are_counted(spark):
    # Made-up export lines with a very long quoted field.
    long_field = '"' + 'a,""b"",' * 12_500 + '"'
    lines = [("1," + long_field + ",x", 3), ('"a""b",,', 3), ("a", 1), ('"x,y"', 1), ("", 1)]
    df = spark.createDataFrame(lines, "line string, n int")
    assert df.where(csv_field_count(F.col("line")) != F.col("n")).count() == 0


def test_a_time_with_a_line_end_is_malformed(spark):
    df = spark.createDataFrame([("2015-01-01 22:00:00",), ("2015-01-01 22:00:00\n",)], "t string")
    assert df.where(F.col("t").rlike(WALLCLOCK_PATTERN)).count() == 1


def test_encoder_follows_its_data_and_survives_a_stopped_save(spark, tmp_path):
    first = spark.createDataFrame([(1,), (2,)], "grid_id int")
    other = spark.createDataFrame([(1,), (3,)], "grid_id int")
    assert models.cell_ids_key(first) == models.cell_ids_key(first.orderBy(F.desc("grid_id"))) != models.cell_ids_key(other)
    path = str(tmp_path / "encoder")
    fs.write_text(spark, f"{path}/half/metadata/part-0", "stopped here")
    assert [models.fit_or_load(first, path)[1] for _ in range(2)] == [True, False]


def test_a_month_without_night_trips_replaces_its_rows(spark, sf0001):
    root = work_dir(spark, "test_month_replaced")
    trips = tables._trips(spark, sf0001)
    tables.upsert_monthly_cell_stats(trips, root)
    month = tables.read_monthly_cell_stats(spark, root).agg(F.min("file_month")).first()[0]
    noon = trips.where(tables.file_month("source_file") == month).withColumn("tpep_pickup_datetime", F.lit("2015-03-04 12:00:00"))
    before = tables.read_monthly_cell_stats(spark, root)
    others = before.where(F.col("file_month") != month).count()
    tables.upsert_monthly_cell_stats(noon, root)
    after = tables.read_monthly_cell_stats(spark, root)
    assert after.where(F.col("file_month") == month).count() == 0 and after.count() == others
    assert after._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_pending_files_are_written_in_one_pass(spark, sf0001):
    root = work_dir(spark, "test_one_pass")
    trips = tables._trips(spark, sf0001)
    files = trips.select("source_file").distinct().count()
    assert [tables.ingest_files(spark, trips, root, max_files=2), tables.ingest_files(spark, trips, root), tables.ingest_files(spark, trips, root)] == [2, files - 2, 0]
    assert len(fs.list_names(spark, f"{root}/data")) == 2 and len(tables.tables_io.committed_units(spark, root)) == files
    assert tables.read_ingested(spark, root).exceptAll(trips.select(*tables.schemas.TRIP_COLUMNS)).isEmpty()


def test_addresses_match_whatever_they_start_with(spark):
    # Made-up licences and venues.
    licences = spark.createDataFrame(
        [(1, "37-12  Main St Queens", 40.7, -73.9), (2, "Tower Hall, New York", 40.7, -73.9), (3, "1 Main Street", 40.7, -73.9), (4, " ", None, None)],
        "license_s_no long, address string, latitude double, longitude double")
    directory = spark.createDataFrame(
        [("a", "A", ["37-12 Main St"], 40.7, -73.9), ("b", "B", ["tower hall,"], 40.7, -73.9), ("c", "C", ["1 Main St"], 40.7, -73.9), ("d", "D", [""], 40.7, -73.9)],
        "id string, name string, address_lines array<string>, lat double, lon double",
    ).withColumn("categories", F.array(F.struct(F.lit("Bars").alias("name"), F.lit("nightlife").alias("alias"))))
    assert {(r.license_s_no, r.id) for r in venues.address_matches(licences, directory).collect()} == {(1, "a"), (2, "b")}


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_copied_sides_are_not_broadcast(spark):
    # Made-up licences and venues; so few rows would be broadcast if the joins left it to Spark's estimate.
    licences = spark.createDataFrame([(1, "12 Elm St Apt 3", 40.75, -73.99)], "license_s_no long, address string, latitude double, longitude double")
    directory = spark.createDataFrame([("v", "Bar", [("Bars", "nightlife")], ["12 Elm St"], 40.75, -73.99)],
                                      "id string, name string, categories array<struct<name:string,alias:string>>, address_lines array<string>, lat double, lon double")
    for joined in (venues.address_matches(licences, directory), venue_ops.match_licences(licences, directory), venue_ops.licence_venue_pairs(licences, directory)):
        assert "Broadcast" not in plan_text(joined)
        assert [(r.license_s_no, r.id) for r in joined.collect()] == [(1, "v")]


def trip_table(spark, monkeypatch) -> str:
    """Made-up trips of two months in one file of many row groups, with tasks that read little of it."""
    monkeypatch.setattr(session, "TASK_BYTES", "64k")
    path = work_dir(spark, "large_trip_file")
    row = {f.name: F.lit(None).cast(f.dataType) for f in tables.schemas.TRIP_SCHEMA.fields}
    row |= {"fare_amount": F.rand(1), "tip_amount": F.rand(2), "source_file": F.concat(F.lit("yellow_tripdata_2015-0"), F.col("id") % 2 + 1, F.lit(".csv"))}
    rows = spark.range(0, 100_000, 1, 1).select(*(c.alias(name) for name, c in row.items()))
    rows.write.option("parquet.block.size", 128 * 1024).parquet(f"{path}/taxi_trips.parquet")
    return path


def tasks_behind(df) -> int:
    """How many tasks wrote the files of ``df``."""
    return len({name.rsplit("/", 1)[-1].split("-")[1] for name in df.inputFiles()})


def test_distinct_trips_are_counted_by_many_tasks(spark, monkeypatch):
    at, reads = trip_table(spark, monkeypatch), []
    monkeypatch.setattr(tables, "dedup_with_copies", lambda df: reads.append(df) or df.withColumn("copies", F.lit(1)))
    assert tasks_behind(tables.trip_dedup(spark, at)) > 4 and len(reads) == 1


def test_trips_are_validated_by_many_tasks(spark, monkeypatch):
    assert tasks_behind(tables.trip_quarantine(spark, trip_table(spark, monkeypatch))) > 4


def test_monthly_files_are_ingested_by_many_tasks(spark, monkeypatch):
    assert tasks_behind(tables.restartable_trip_ingest(spark, trip_table(spark, monkeypatch))) > 4


def test_cluster_rounds_are_cut_small(spark, monkeypatch):
    class Counted:
        """Takes the place of k-means and counts the tasks of a round."""

        def __init__(self, **_):
            pass

        def fit(self, rows):
            raise StopIteration(rows.rdd.getNumPartitions())

    monkeypatch.setattr(models, "KMeans", Counted)
    monkeypatch.setattr(models, "CLUSTER_TASK_BYTES", "1m")
    points = spark.range(0, 3_000_000, 1, 16).select(F.rand(1).alias("lat"), F.rand(2).alias("lon"))
    with session.setting(spark, "spark.sql.shuffle.partitions", "64"), pytest.raises(StopIteration) as stopped:
        models.cluster_points(points, 2, 1, 1)
    assert stopped.value.value > 16


def test_implausible_trips_are_found_with_few_looks_at_their_times(spark, tmp_path):
    # Made-up trips: ten in the morning until the given time, so many miles.
    trips = [("10:30:00", 5.0), ("09:59:59", 5.0), ("10:30:00", 201.0), ("10:00:00", 5.0), ("10:00:00", 201.0), ("10:03:00", 5.0),
             ("10:02:59", 5.0), ("10:02:59", float("nan")), ("09:00:00", None), ("noon", 201.0), (None, 201.0)]
    rows = [("trips.csv", "2015-03-04 10:00:00", end and f"2015-03-04 {end}", miles) for end, miles in trips]
    rows += [("trips.csv", "2015-03-04 10:00:00", f"2015-03-05 {end}", 5.0) for end in ("10:00:00", "10:00:01")] + [("trips.csv", None, "2015-03-04 10:00:00", 201.0)]
    columns = "source_file string, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    found = trip_reports.implausible_trip_speeds(spark, str(tmp_path))
    assert sorted((r.flag, r.duration_s) for r in found.collect()) == [
        ("negative_duration", -1), ("too_far", 0), ("too_far", 179), ("too_far", 1800), ("too_fast", 179), ("too_long", 86401)]
    kept = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line)
    assert kept.count("RLIKE(tpep_pickup_datetime") <= 4
