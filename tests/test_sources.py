"""CSV readers and round trips through the sinks."""

import pytest
from pyspark.sql import functions as F
from nightcab.plans import cell_stats, models, tables
from nightcab.schemas import TRIP_COLUMNS
from nightcab.session import work_dir
from nightcab.sources.tables import (
    read_monthly_extracts,
    read_table,
    read_trips,
    read_venue_export_csv,
    read_labelled,
)
from nightcab.operators import colours
from tests.helpers import same_rows, sf_dir, spark_rows


def test_monthly_csv_extracts_round_trip(spark):
    base = sf_dir("sf0.001")
    trips = read_table(spark, base, "taxi_trips")
    out = work_dir(spark, "test_csv_extracts")
    month = trips.where(F.col("source_file") == "yellow_tripdata_2015-03.csv").drop("source_file")
    month.coalesce(1).write.option("header", True).csv(f"{out}/yellow_tripdata_2015-03")
    back = read_monthly_extracts(spark, f"{out}/yellow_tripdata_2015-03")
    assert back.count() == month.count()
    same_rows(spark_rows(back.drop("source_file")), spark_rows(month))
    csv_trips = read_trips(spark, f"{out}/yellow_tripdata_2015-03", fmt="csv")
    assert csv_trips.columns == TRIP_COLUMNS


def test_green_extracts_bind_by_name(spark):
    base = sf_dir("sf0.001")
    green = read_table(spark, base, "green_trips")
    out = work_dir(spark, "test_green_csv")
    green.drop("source_file").coalesce(1).write.option("header", True).csv(out)
    back = read_monthly_extracts(spark, out, colour="green").withColumn("source_file", F.lit("green_tripdata_2015-01.csv"))
    both = colours.unify(read_table(spark, base, "taxi_trips").limit(0), back)
    assert both.where(F.col("colour") == "green").count() == green.count()


def test_venue_export_csv_reader(spark):
    base = sf_dir("sf0.01")
    lines = read_table(spark, base, "venue_export_lines").orderBy("file_name", "line_no")
    out = work_dir(spark, "test_venue_csv")
    lines.select("line").coalesce(1).write.text(out)
    rows = read_venue_export_csv(spark, out).collect()
    assert len(rows) > 0 and all(r["id"] is None or len(r["id"]) > 0 for r in rows)
    assert any("[" in (r["categories"] or "") and "," in (r["categories"] or "") for r in rows)


def test_labelled_rows_from_tuple_text(spark):
    base = sf_dir("sf0.01")
    stats = cell_stats.night_cell_stats(spark, base)
    out = work_dir(spark, "test_labelled")
    cell_stats.to_tuple_text(stats).write.text(out)
    got = read_labelled(spark, out, label=0, features=(1,))
    same_rows(spark_rows(got), spark_rows(stats.select(F.col("grid_id").cast("double"), F.col("dropoffs").cast("double"))))


def test_model_input_from_sql_runs_each_query(spark):
    base = sf_dir("sf0.001")
    a = models.model_input_from_sql(spark, base, "SELECT grid_id, pickups FROM cell_stats")
    b = models.model_input_from_sql(spark, base, "SELECT count(*) AS n FROM licences")
    assert a.columns == ["grid_id", "pickups"] and a.count() > 0
    assert b.first().n == read_table(spark, base, "licences").count()
    assert not spark.catalog.tableExists("licences")


def test_tip_model_takes_other_labels_and_features(spark):
    # Made up for the test: the label is an exact line in one of the two features.
    sql = "SELECT id, 3 * id + 5 AS cost, id AS size, id % 7 AS noise FROM range(400)"
    terms = {r.term: r.value for r in models.tip_model_from_sql(spark, sf_dir("sf0.001"), sql, label="cost", key="id").collect()}
    assert abs(terms["size"] - 3) < 0.01 and abs(terms["noise"]) < 0.5
    assert terms["test_rows"] == 40 and terms["train_rows"] == 360
    one = {r.term for r in models.tip_model_from_sql(spark, sf_dir("sf0.001"), sql, label="cost", key="id", features=["size"]).collect()}
    assert "size" in one and "noise" not in one


def test_features_may_have_the_names_of_the_result(spark):
    # Made up for the test: the label is an exact line in a feature called label.
    sql = "SELECT id, 3 * id + 5 AS cost, id AS label, id % 7 AS prediction FROM range(400)"
    terms = {r.term: r.value for r in models.tip_model_from_sql(spark, sf_dir("sf0.001"), sql, label="cost", key="id").collect()}
    assert abs(terms["label"] - 3) < 0.01 and abs(terms["prediction"]) < 0.5 and terms["r2"] > 0.99


def _write_trips(trips, path):
    trips.coalesce(1).write.option("header", True).csv(path)


def test_trip_folder_binds_columns_by_name(spark):
    trips = read_table(spark, sf_dir("sf0.001"), "taxi_trips").drop("source_file").limit(50).persist()
    folder = work_dir(spark, "test_trip_folder")
    _write_trips(trips, f"{folder}/yellow_tripdata_2015-01.csv")
    _write_trips(trips.select(*[F.col(c).alias(c.upper()) for c in reversed(trips.columns)]), f"{folder}/yellow_tripdata_2015-02.csv")
    _write_trips(trips, f"{folder}/yellow_tripdata_2014-01.csv")
    loaded = tables.load_trip_csv_folder(spark, folder)
    first, second = (loaded.filter(F.col("file_month") == month).drop("file_month") for month in ("2015-01", "2015-02"))
    assert loaded.count() == 100
    same_rows(spark_rows(first), spark_rows(second))
    assert tables.load_trip_csv_folder(spark, folder, months=[2, 3], cab_colours=["yellow"]).count() == 50
    assert tables.load_trip_csv_folder(spark, folder, year=2013).count() == 0
    _write_trips(trips.drop("fare_amount"), f"{folder}/yellow_tripdata_2015-03.csv")
    with pytest.raises(ValueError, match="fare_amount"):
        tables.load_trip_csv_folder(spark, folder)


def test_licence_csv_keeps_quoted_fields_whole(spark):
    # Made up for the test: a name with a comma, quotes and a line break.
    name = ' A "B", C\r\nD\t'
    row = read_table(spark, sf_dir("sf0.001"), "licences").limit(2).withColumn("dba", F.lit(name)).withColumn("city", F.lit(""))
    path = f"{work_dir(spark, 'test_licence_csv')}/licences.csv"
    row.select(*reversed(row.columns)).write.options(
        header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    loaded = tables.load_licence_csv(spark, path)
    assert [(r.dba, r.city) for r in loaded.collect()] == [(name, None)] * 2
    same_rows(spark_rows(loaded.drop("city", "dba")), spark_rows(row.drop("city", "dba")))
