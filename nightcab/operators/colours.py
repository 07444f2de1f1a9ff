"""Yellow and green trips in one layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcab.functions.times import file_month, parse_wallclock

# Columns both layouts carry under the same name.
SHARED = [
    "vendor_id", "passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude", "ratecode_id",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
]


def unify(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both colours with shared names, bound by column name, never by position.

    Adds colour, file_month, the pickup/dropoff text and parsed wall-clock
    times; ehail_fee and trip_type are null for yellow rows.
    """
    y = yellow.select(
        F.lit("yellow").alias("colour"), "source_file",
        F.col("tpep_pickup_datetime").alias("pickup_text"), F.col("tpep_dropoff_datetime").alias("dropoff_text"),
        *SHARED, F.lit(None).cast("double").alias("ehail_fee"), F.lit(None).cast("int").alias("trip_type"),
    )
    g = green.select(
        F.lit("green").alias("colour"), "source_file",
        F.col("lpep_pickup_datetime").alias("pickup_text"), F.col("lpep_dropoff_datetime").alias("dropoff_text"),
        *SHARED, "ehail_fee", "trip_type",
    )
    both = y.unionByName(g)
    return both.withColumn("file_month", file_month("source_file")).withColumn(
        "pickup_datetime", parse_wallclock("pickup_text")
    ).withColumn("dropoff_datetime", parse_wallclock("dropoff_text"))
