"""Job-level laws: the fused plan, the hotspot golden, venue matching, table writes."""

import uuid

from pyspark.sql import functions as F
from nightcab.operators import cells, trips as trip_ops, venues as venue_ops
from nightcab.operators.positions import with_positions
from nightcab.plans import cell_stats, licences, tables, venues
from nightcab.schemas import CELL_STATS_SCHEMA, LICENCE_SCHEMA, VENUE_DIRECTORY_SCHEMA
from nightcab.session import work_dir
from nightcab.sources import catalog
from nightcab.sources.tables import read_table
from nightcab.sources.tables_io import upsert_by_key
from tests.helpers import same_rows, sf_dir, spark_rows


def test_fused_flows_equal_separate_aggregates(spark):
    trips = read_table(spark, sf_dir("sf0.01"), "taxi_trips")
    fused = trip_ops.trip_flows(trips)
    night = trip_ops.in_hour_window(trips, 22, 3).where(cells.DEFAULT_GRID.contains(*trip_ops.PICKUP))
    g = cells.DEFAULT_GRID
    p = night.groupBy(g.cell(*trip_ops.PICKUP).alias("grid_id")).agg(F.count(F.lit(1)).alias("pickups"))
    d = night.where(F.col("dropoff_latitude").isNotNull() & F.col("dropoff_longitude").isNotNull()).groupBy(
        g.cell(*trip_ops.DROPOFF).alias("grid_id")).agg(F.count(F.lit(1)).alias("dropoffs"), F.sum(F.coalesce("tip_amount", F.lit(0.0))).alias("tip"))
    joined = p.join(d, "grid_id")
    got = fused.where("pickups > 0 and dropoffs > 0")
    same_rows(spark_rows(got.select("grid_id", "pickups", "dropoffs", "tip")),
              spark_rows(joined.select("grid_id", "pickups", "dropoffs", "tip")))


def test_cell_plan_scans_trips_once_without_python_or_cartesian(spark):
    base = sf_dir("sf0.01")
    stats = cell_stats.build_cell_stats(read_table(spark, base, "taxi_trips"), read_table(spark, base, "venue_points"))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("taxi_trips.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert "PushedFilters" in plan


def test_hotspot_golden(spark):
    # Cell rows back-solved from the published top-ten report.
    rows = [
        (3029, 111093, 74727, 102960.390625, 2, 226, 6.5), (2908, 93762, 103820, 88409.0859375, 5, 367, 19.0),
        (2414, 83556, 191337, 90179.0078125, 7, 4802, 23.0), (3389, 79945, 85233, 72249.1015625, 1, 641, 4.0),
        (2535, 78879, 124037, 84634.96875, 1, 89, 3.0), (3025, 74020, 156618, 68368.4765625, 2, 19, 9.0),
        (2681, 73667, 75645, 96695.5390625, 4, 1465, 13.0), (1588, 65250, 165763, 85974.1796875, 1, 253, 3.5),
        (2907, 64781, 70613, 64075.3046875, 3, 345, 9.5), (2911, 62483, 104059, 63037.7421875, 2, 288, 7.5),
        (1, 10, 10, 1.0, 1, 1, 1.0),
    ]
    stats = spark.createDataFrame(rows, CELL_STATS_SCHEMA)
    out = cells.hotspots(stats).collect()
    assert [r.grid_id for r in out] == [r[0] for r in rows[:10]]
    first = out[0]
    assert (first.rank, first.lat, first.lon) == (1, 40.75, -73.991)
    for got, want in zip([first.pickups, first.dropoffs, first.tip, first.avg_review, first.avg_ratings],
                         [304.364383562, 204.731506849, 282.083261986, 113.0, 3.25]):
        assert abs(got - want) < 1e-8


def test_hotspots_with_fewer_rows_and_ties(spark):
    stats = spark.createDataFrame([(5, 1, 1, 1.0, 1, 1, 1.0), (3, 1, 1, 1.0, 1, 1, 1.0)], CELL_STATS_SCHEMA)
    assert [(r.rank, r.grid_id) for r in cells.hotspots(stats).collect()] == [(1, 3), (2, 5)]


def test_empty_summary_has_five_rows(spark):
    empty = spark.createDataFrame([], "label double, pickups double, dropoffs double, avg_review double, avg_ratings double")
    rows = cells.summarize(empty, ["label", "pickups", "dropoffs", "avg_review", "avg_ratings"]).collect()
    assert len(rows) == 5 and all(r.n == 0 and r.mean is None for r in rows)


def _licence(serial, lat, lon, address="1 TEST ST  NEW YORK NY 10001"):
    vals = [None] * len(LICENCE_SCHEMA.fields)
    names = [f.name for f in LICENCE_SCHEMA.fields]
    vals[names.index("license_s_no")] = serial
    vals[names.index("license_type_name")] = "TAVERN WINE"
    vals[names.index("latitude")] = lat
    vals[names.index("longitude")] = lon
    vals[names.index("address")] = address
    return tuple(vals)


def test_repair_ragged(spark):
    lines = spark.createDataFrame([
        ("f", 2, "0,1 A St,[['Pizza', 'pizza']],id1,40.7,-73.9,Name,1 A ST,4.0,10"),
        ("f", 3, "1,2 B St,[['Bars', 'bars'], ['Pubs', 'pubs']],id2,40.7,-73.9,Name,2 B ST,4.0,10"),
        ("f", 4, "2,3 C St,None,id3,40.7,-73.9,Name,3 C ST,4.0,10"),
    ], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in venue_ops.repair_ragged(lines).collect()}
    assert got[2].field_count == 9 and got[2].fields[2] == "id1"
    assert got[3].field_count == 9 and got[3].fields[2] == "id2"
    assert got[4].field_count == 10


def test_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(k,) for k in [5, 3, 3, 9, 1, 7, 7, 7, 2]], "k long")
    rows = sorted((r.position, r.k) for r in with_positions(df, ["k"], partitions=4).collect())
    assert [p for p, _ in rows] == list(range(9))
    assert [k for _, k in rows] == sorted([5, 3, 3, 9, 1, 7, 7, 7, 2])


def test_upsert_is_idempotent(spark):
    target = work_dir(spark, "test_upsert")
    lic = read_table(spark, sf_dir("sf0.001"), "licences")
    once = spark_rows(upsert_by_key(spark, target, lic, ["license_s_no"]))
    twice = spark_rows(upsert_by_key(spark, target, lic, ["license_s_no"]))
    same_rows(once, twice)
    assert len(once) == lic.select("license_s_no").distinct().count()


def test_restartable_ingest_survives_a_crash_midway(spark):
    base = sf_dir("sf0.001")
    target = work_dir(spark, "test_ingest")
    trips = read_table(spark, base, "taxi_trips")
    tables.ingest_files(spark, trips, target, max_files=3)
    # A crash after writing a file's rows but before its commit marker: the
    # half-written folder stays invisible and the file is ingested again.
    name = tables.pending_files(spark, trips, target)[0]
    trips.where(F.col("source_file") == name).write.parquet(f"{target}/data/{name}-crashed")
    tables.ingest_files(spark, trips, target)
    same_rows(spark_rows(tables.read_ingested(spark, target)), spark_rows(trips))


def test_time_layout_prunes_to_date_range(spark):
    base = sf_dir("sf0.001")
    out = work_dir(spark, "test_time_layout")
    tables.write_time_partitioned(read_table(spark, base, "taxi_trips"), out)
    part = tables.read_time_partitioned(spark, out, "2015-03-01", "2015-03-31")
    want = tables.with_time_keys(read_table(spark, base, "taxi_trips")).where(
        F.col("pickup_date").between(F.lit("2015-03-01").cast("date"), F.lit("2015-03-31").cast("date")))
    same_rows(spark_rows(part), spark_rows(want))
    assert "PartitionFilters: [isnotnull(pickup_date" in part._jdf.queryExecution().executedPlan().toString()


def test_quarantine_split_is_lossless(spark):
    base = sf_dir("odd")
    got = tables.trip_quarantine(spark, base)
    assert got.count() == read_table(spark, base, "taxi_trips").count()


def test_parse_trip_lines_flags_malformed_lines(spark):
    # Lines made up for the test: a good one, a shifted decimal comma, a short one, an "NA".
    good = "1,2015-01-01 22:00:00,2015-01-01 22:10:00,1,1.5,-73.99,40.75,1,N,-73.98,40.76,1,8.0,0.5,0.5,1.0,0.0,0.3,10.3"
    lines = spark.createDataFrame([
        ("f", 1, "header"), ("f", 2, good), ("f", 3, good.replace("1.5", "1,5")), ("f", 4, "1,2,3"),
        ("f", 5, good.replace(",1.0,", ",NA,")), ("f", 6, "   "),
    ], "file_name string, line_no bigint, line string")
    rows = {r.line_no: r for r in venues.parse_lines(lines).collect()}
    assert set(rows) == {2, 3, 4, 5}
    assert not rows[2].malformed and rows[2].tip_amount == 1.0
    assert rows[3].malformed and rows[4].malformed and rows[4].total_amount is None
    assert rows[5].malformed and rows[5].tip_amount is None


def test_clean_export_sets_aside_ragged_lines(spark):
    # Export lines made up for the test.
    header = ",address,categories,id,lat,long,name,orig_add,rating,review_count"
    lines = spark.createDataFrame([
        ("f", 1, header),
        ("f", 2, '0,1 A St,"[[\'Pizza\', \'pizza\']]",id1,40.7,-73.9,"Name, with comma",1 A ST,4.0,10'),
        ("f", 3, "1,2 B St,None,id2,,-73.9,Plain,2 B ST,x,7"),
        ("f", 4, "2,too,few"),
        ("f", 5, header),
    ], "file_name string, line_no bigint, line string")
    rows = {r.line_no: r for r in venue_ops.parse_venue_export(lines).collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2].field_count == 10 and rows[2].category_names == ["Pizza"] and rows[2].review == 10
    assert rows[3].field_count == 10 and rows[3].lat is None and rows[3].rating is None and rows[3].category_names == []
    assert rows[4].field_count == 3

    clean = venues.clean_export(lines, work_dir(spark, "test_clean_export"))
    assert sorted(r.line_no for r in clean.collect()) == [2, 3]
    for some in (lines.where("line_no = 4"), lines.limit(0)):
        assert venues.clean_export(some, work_dir(spark, "test_clean_export")).count() == 0


def test_normalize_and_active_licences_run_on_odd_rows(spark):
    base = sf_dir("odd")
    assert licences.normalize_licence_addresses(spark, base).count() == read_table(spark, base, "licences").count()
    assert licences.active_licences_by_county(spark, base).where("active <= 0").count() == 0


def test_positions_split_a_hot_key(spark):
    df = spark.createDataFrame([(1,)] * 300 + [(0,)] * 5 + [(2,)] * 5, "k long")
    out = with_positions(df, ["k"], partitions=4)
    rows = sorted((r.position, r.k) for r in out.collect())
    assert [p for p, _ in rows] == list(range(310))
    assert [k for _, k in rows] == [0] * 5 + [1] * 300 + [2] * 5


def test_enrich_reports_venues_kept(spark):
    base = sf_dir("sf0.01")
    out = work_dir(spark, "test_enrich_count")
    saved, n = venues.enrich_licences_job(spark, read_table(spark, base, "licences"),
                                          read_table(spark, base, "venue_directory"), out)
    assert n == saved.count()
    from nightcab.sources import fs
    assert fs.read_text(spark, f"{out}/venues_kept.txt").strip() == str(n)


def test_text_round_trip_both_copies_equal_the_cell_table(spark):
    base = sf_dir("sf0.01")
    stats = spark_rows(cell_stats.night_cell_stats(spark, base))
    from_tuples = spark_rows(cell_stats.cell_stats_text_roundtrip(spark, base))
    from_csv = spark_rows(spark.table("cell_stats_csv_copy"))
    same_rows(from_tuples, stats, rel=0, abs_tol=0)
    same_rows(from_csv, stats, rel=0, abs_tol=0)


def test_cell_tip_residuals_laws(spark):
    from nightcab.plans import models as model_plans

    base = sf_dir("sf0.01")
    rows = model_plans.cell_tip_residuals(spark, base).collect()
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.rank)
    assert all(abs(a.residual) >= abs(b.residual) for a, b in zip(ordered, ordered[1:]))
    assert all(abs(r.residual - (r.label - r.prediction)) < 1e-12 for r in rows)
    assert len(rows) == cell_stats.cell_features(spark, base).count()


def test_licence_match_agreement_laws(spark):
    base = sf_dir("odd")
    rows = venues.licence_match_agreement(spark, base).collect()
    lic = read_table(spark, base, "licences")
    assert sum(r.licences for r in rows) == lic.select("license_s_no").distinct().count()
    for r in rows:
        assert r.same_venue <= r.both_matched <= min(r.position_matches, r.address_matches) <= r.licences
        assert r.agreement is None or 0.0 <= r.agreement <= 1.0


def test_cell_stats_survive_repartitioning(spark):
    base = sf_dir("sf0.01")
    trips = read_table(spark, base, "taxi_trips")
    points = read_table(spark, base, "venue_points")
    a = spark_rows(cell_stats.build_cell_stats(trips, points))
    b = spark_rows(cell_stats.build_cell_stats(trips.repartition(13, "payment_type"), points.repartition(3)))
    same_rows(a, b)


def test_pickups_sum_to_filtered_trip_count(spark):
    base = sf_dir("odd")
    trips = read_table(spark, base, "taxi_trips")
    flows = trip_ops.trip_flows(trips)
    night_in_box = trip_ops.in_hour_window(trips, 22, 3).where(cells.DEFAULT_GRID.contains(*trip_ops.PICKUP)).count()
    assert flows.agg(F.sum("pickups")).first()[0] == night_in_box
    with_dropoff = trip_ops.in_hour_window(trips, 22, 3).where(
        cells.DEFAULT_GRID.contains(*trip_ops.PICKUP) & F.col("dropoff_latitude").isNotNull()
        & F.col("dropoff_longitude").isNotNull()).count()
    assert flows.agg(F.sum("dropoffs")).first()[0] == with_dropoff


def test_card_only_model_beside_all_trips(spark):
    from nightcab.plans import models as model_plans

    base = sf_dir("sf0.01")
    rows = {r.term: r for r in model_plans.tip_model_card_only(spark, base).collect()}
    assert {"intercept", "pickups", "dropoffs", "avg_review", "avg_ratings", "reg_param", "r2"} <= set(rows)
    cv = {r.term: r.value for r in model_plans.tip_model_cv(spark, base).collect()}
    assert abs(rows["intercept"].all_trips - cv["intercept"]) < 1e-9
    assert rows["reg_param"].card_trips in model_plans.REG_GRID


def test_rerun_of_the_evening_table_doubles_its_rows(spark):
    trips = read_table(spark, sf_dir("sf0.001"), "taxi_trips")
    db = "test_evening_" + uuid.uuid4().hex[:8]
    catalog.create_database(spark, db, work_dir(spark, "test_evening"))
    once = tables.materialize_evening_trips(spark, trips, f"{db}.evening").count()
    assert once > 0 and tables.materialize_evening_trips(spark, trips, f"{db}.evening").count() == 2 * once


def test_catalog_reports_the_rows_of_registered_files(spark):
    base = sf_dir("sf0.001")
    for r in tables.catalog_table_stats(spark, base).collect():
        table = read_table(spark, base, r.table_name)
        assert (r.row_count, r.column_count) == (table.count(), len(table.columns)) and r.size_bytes > 0


def test_trips_without_a_time_spread_over_tasks(spark):
    trips = read_table(spark, sf_dir("sf0.001"), "taxi_trips").withColumn("tpep_pickup_datetime", F.lit(None).cast("string"))
    out = work_dir(spark, "test_untimed")
    tables.write_time_partitioned(trips, out, partitions=6)
    sizes = [r["count"] for r in tables.read_time_partitioned(spark, out).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 6 and max(sizes) < trips.count() / 2
