"""Declared schemas of every input and output table.

Inputs are read with these schemas rather than inferred, so a change in an
upstream file layout fails loudly instead of silently retyping columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    types = {
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "float": FloatType(),
        "string": StringType(),
    }
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# Yellow trip record, in extract order; source_file names the monthly file.
TRIP_SCHEMA = _schema(
    "vendor_id int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int,"
    " trip_distance double, pickup_longitude double, pickup_latitude double, ratecode_id int,"
    " store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, payment_type int,"
    " fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double, source_file string"
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
# The 19 fields of a yellow CSV line (everything but source_file).
TRIP_LINE_SCHEMA = StructType(TRIP_SCHEMA.fields[:19])

GREEN_SCHEMA = _schema(
    "vendor_id int, lpep_pickup_datetime string, lpep_dropoff_datetime string, store_and_fwd_flag string,"
    " ratecode_id int, pickup_longitude double, pickup_latitude double, dropoff_longitude double,"
    " dropoff_latitude double, passenger_count int, trip_distance double, fare_amount double, extra double,"
    " mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double,"
    " total_amount double, payment_type int, trip_type int, source_file string"
)

LICENCE_SCHEMA = _schema(
    "license_s_no bigint, license_type_name string, license_class_code int, license_type_code string,"
    " zone_office_name string, zone_office_number int, county_name string, premisis_name string, dba string,"
    " address_line_1 string, address_line_2 string, city string, state string, zip int,"
    " license_certificate_no string, license_issue_date string, license_eff_date string,"
    " license_exp_date string, latitude double, longitude double, location_string string, address string"
)
LICENCE_COLUMNS = [f.name for f in LICENCE_SCHEMA.fields]

CATEGORY_TYPE = ArrayType(StructType([StructField("name", StringType()), StructField("alias", StringType())]))
VENUE_DIRECTORY_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("rating", DoubleType()),
        StructField("review_count", IntegerType()),
        StructField("categories", CATEGORY_TYPE),
        StructField("address_lines", ArrayType(StringType())),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

# One row per weekly opening; day 0 is Monday, times are HH:mm.
VENUE_HOURS_SCHEMA = _schema("venue_id string, day int, opens string, closes string")

VENUE_POINT_SCHEMA = _schema("review int, rating float, lat double, long double")

# Text tables: one row per line of an exported file.
LINES_SCHEMA = _schema("file_name string, line_no bigint, line string")

# Header of the venue export files written by the lookup tool.
VENUE_EXPORT_HEADER = ",address,categories,id,lat,long,name,orig_add,rating,review_count"
VENUE_EXPORT_FIELDS = ["index", "address", "categories", "id", "lat", "long", "name", "orig_add", "rating", "review_count"]

CELL_STATS_SCHEMA = _schema(
    "grid_id int, pickups bigint, dropoffs bigint, tip double, number_of_restaurants bigint,"
    " total_review_cnts bigint, sum_of_ratings double"
)
CELL_STATS_COLUMNS = [f.name for f in CELL_STATS_SCHEMA.fields]

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]
