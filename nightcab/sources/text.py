"""Parsing raw yellow CSV text into typed rows, with a quarantine flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcab.schemas import TRIP_LINE_SCHEMA

# Header line of the yellow monthly extracts.
YELLOW_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
    "pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
    "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
)


def parse_trip_lines(lines: DataFrame, header: str = YELLOW_HEADER) -> DataFrame:
    """Typed trip rows from unquoted CSV lines, bound by position.

    Header lines (line 1 of a file, or equal to the header) and lines blank
    after trimming are skipped.  Each field is trimmed; empty or unparseable
    fields become null, fields past the 19th are ignored and missing ones
    are null.  ``malformed`` marks lines with a field count other than 19 or
    a field that failed to parse.
    """
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != F.lit(header)) & (F.trim("line") != ""))
    tokens = F.split(F.col("line"), ",", -1)
    fields = []
    bad = F.size(tokens) != len(TRIP_LINE_SCHEMA.fields)
    for i, f in enumerate(TRIP_LINE_SCHEMA.fields):
        raw = F.trim(F.get(tokens, i))
        present = raw.isNotNull() & (raw != "")
        typ = f.dataType.simpleString()
        value = F.when(present, raw if typ == "string" else raw.try_cast(typ))
        if typ != "string":
            bad = bad | (present & value.isNull())
        fields.append(value.alias(f.name))
    return body.select("file_name", "line_no", *fields, bad.alias("malformed"))
