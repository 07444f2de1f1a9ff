"""Licence register jobs: batches, upserts, address cleaning, licences in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab import schemas
from nightcab.functions.text import collapse_whitespace
from nightcab.functions.times import parse_us_date
from nightcab.operators.positions import slice_rows
from nightcab.session import work_dir
from nightcab.sources.tables import read_table
from nightcab.sources.tables_io import upsert_by_key


def _licences(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "licences")


def licence_batch_slice(spark: SparkSession, base_dir: str, start: int = 0, end: int = 2999) -> DataFrame:
    """One batch of licences by position in serial-number order (end exclusive)."""
    sliced = slice_rows(_licences(spark, base_dir), ["license_s_no"], start, end)
    return sliced.select("position", *schemas.LICENCE_COLUMNS)


def licence_register_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the licence export into a register keyed by serial, twice.

    The second merge of the same export must leave the register unchanged.
    """
    target = work_dir(spark, "licence_register_upsert")
    export = _licences(spark, base_dir)
    upsert_by_key(spark, target, export, ["license_s_no"])
    return upsert_by_key(spark, target, export, ["license_s_no"])


def normalize_addresses(licences: DataFrame) -> DataFrame:
    return licences.select("license_s_no", collapse_whitespace("address").alias("address_clean"))


def normalize_licence_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup addresses with white-space runs collapsed and ends trimmed."""
    return normalize_addresses(_licences(spark, base_dir))


def active_licences(licences: DataFrame, on: dt.date) -> DataFrame:
    """Licences in force on a date, per county and licence type (each serial once)."""
    eff, exp = parse_us_date("license_eff_date"), parse_us_date("license_exp_date")
    day = F.lit(on)
    live = licences.where(eff.isNotNull() & exp.isNotNull() & (eff <= day) & (day <= exp))
    per_serial = live.groupBy("county_name", "license_type_name", "license_s_no").agg(F.count(F.lit(1)).alias("_n"))
    return per_serial.groupBy("county_name", "license_type_name").agg(F.count(F.lit(1)).alias("active"))


def active_licences_by_county(spark: SparkSession, base_dir: str, on: dt.date = dt.date(2015, 12, 31)) -> DataFrame:
    return active_licences(_licences(spark, base_dir), on)
