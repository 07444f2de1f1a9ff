"""Readers for the stored tables and the raw CSV extracts.

Every reader applies a declared schema.  Parquet tables are read by path;
CSV extracts keep the header handling and quoting of the files they model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcab import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "taxi_trips": schemas.TRIP_SCHEMA,
    "green_trips": schemas.GREEN_SCHEMA,
    "licences": schemas.LICENCE_SCHEMA,
    "venue_directory": schemas.VENUE_DIRECTORY_SCHEMA,
    "venue_hours": schemas.VENUE_HOURS_SCHEMA,
    "venue_points": schemas.VENUE_POINT_SCHEMA,
    "trip_lines": schemas.LINES_SCHEMA,
    "venue_export_lines": schemas.LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table, with its declared schema when there is one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet", mode: str = "PERMISSIVE") -> DataFrame:
    """Yellow trips from Parquet, or from headed CSV extracts (one header per file).

    Malformed CSV fields become null in ``PERMISSIVE`` mode and so fail the
    filters downstream; ``FAILFAST`` stops at the first bad line instead.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.TRIP_SCHEMA).parquet(path)
    df = (
        spark.read.schema(schemas.TRIP_LINE_SCHEMA)
        .option("header", True)
        .option("mode", mode)
        .csv(path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_venue_points(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = False) -> DataFrame:
    """Venue points ``review, rating, lat, long``."""
    if fmt == "parquet":
        return spark.read.schema(schemas.VENUE_POINT_SCHEMA).parquet(path)
    return spark.read.schema(schemas.VENUE_POINT_SCHEMA).option("header", header).csv(path)


def read_headed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """CSV text typed by ``schema``, its fields bound by the names in the header in any case and order.

    Empty fields, and numbers that can't be read, are null; other text stays as
    written.  A missing column is an error, and so are files under ``path``
    whose headers differ.
    """
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    held = {name.strip().lower(): name for name in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in held]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def typed(field):
        text = F.col("`" + held[field.name.lower()].replace("`", "``") + "`")
        return F.nullif(text, F.lit("")).try_cast(field.dataType).alias(field.name)

    return raw.select(*[typed(f) for f in schema.fields], F.col("_metadata.file_name").alias("source_file"))


def read_licences(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The 22-column licence export; quoted CSV fields may hold commas, quotes and line breaks."""
    if fmt == "parquet":
        return spark.read.schema(schemas.LICENCE_SCHEMA).parquet(path)
    return read_headed_csv(spark, path, schemas.LICENCE_SCHEMA, multi_line=True).drop("source_file")


def read_monthly_extracts(spark: SparkSession, path: str, colour: str = "yellow") -> DataFrame:
    """Monthly CSV extracts of one cab colour; ``source_file`` is the name of the file a row came from."""
    return read_headed_csv(spark, path, schemas.TRIP_LINE_SCHEMA if colour == "yellow" else StructType(schemas.GREEN_SCHEMA.fields[:-1]))


def read_venue_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Venue export CSV files, whose category field holds commas inside quotes."""
    ddl = ", ".join(f"`{c}` string" for c in schemas.VENUE_EXPORT_FIELDS)
    return (
        spark.read.schema(ddl)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def read_labelled(spark: SparkSession, path: str, label: int = 0, features: tuple[int, ...] = (1,),
                  sep: str = ",") -> DataFrame:
    """Delimited text rows as a double ``label`` and ``f<i>`` feature columns, by field position.

    Fields that are missing or not numbers become null.
    """
    tokens = F.split(F.translate(F.col("value"), "()", ""), sep, -1)

    def field(i: int):
        return F.trim(F.get(tokens, i)).try_cast("double")

    return spark.read.text(path).select(
        field(label).alias("label"), *[field(i).alias(f"f{i}") for i in features]
    )
