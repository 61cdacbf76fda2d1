"""Readers for the input tables, each under its fixed schema.

Every reader takes a path (a file, a folder or a Hive-style partitioned root)
and returns a lazy DataFrame; filters expressed on the partition columns
reach the scan as partition filters, others as pushed Parquet filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.keys import as_date, day_key
from footfall.sources import schemas as S
from footfall.sources.pixel_lines import FIELDS_DDL, parse_timestamp


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_exposure_log(spark: SparkSession, path: str) -> DataFrame:
    """Parsed pixel log (timestamp, id, type, guid) stored as Parquet."""
    return _parquet(spark, path, S.EXPOSURE_LOG)


def read_exposure_log_csv(spark: SparkSession, path_glob: str) -> DataFrame:
    """Pixel log CSV files with a header line, columns bound by position.

    Folders are read to any depth.  The header names are ignored; a bad
    timestamp or empty field becomes null, extra fields are dropped and short
    rows are padded with nulls.  Times and quotes follow the rules for log lines.
    """
    rows = (
        spark.read.schema(FIELDS_DDL)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .csv(path_glob)
    )
    return rows.select(parse_timestamp(F.col("ts")).alias("timestamp"), "id", "type", "guid")


def read_pixel_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, S.PIXEL_LOG_LINE)


def read_daily_device(spark: SparkSession, path: str, panel_year: int | None = None) -> DataFrame:
    """Device panel, optionally restricted to one year (a partition filter)."""
    df = _parquet(spark, path, S.DAILY_DEVICE)
    if panel_year is not None:
        df = df.where(F.col("year") == F.lit(panel_year).cast("smallint"))
    return df


def read_place(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, S.PLACE)


def read_polygon_event(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Sightings, optionally only the load days ``start..end`` (both included)."""
    df = _parquet(spark, path, S.POLYGON_EVENT)
    if start is not None or end is not None:
        df = df.where(load_day_between(start, end))
    return df


def load_day_between(start: dt.date | str | None, end: dt.date | str | None):
    """Inclusive filter on the string day key ``d``; compares strings, not numbers."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("d") >= F.lit(day_key(as_date(start))))
    if end is not None:
        cond = cond & (F.col("d") <= F.lit(day_key(as_date(end))))
    return cond


def read_household_edge(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, S.HOUSEHOLD_EDGE)


def read_project(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, S.PROJECT)


def read_report_request(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, S.REPORT_REQUEST)


class Sources:
    """The input tables of one data folder, read lazily under fixed schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def exposure_log(self) -> DataFrame:
        return read_exposure_log(self.spark, self.path("exposure_log"))

    def pixel_log_line(self) -> DataFrame:
        return read_pixel_log_lines(self.spark, self.path("pixel_log_line"))

    def daily_device(self, panel_year: int | None = None) -> DataFrame:
        return read_daily_device(self.spark, self.path("daily_device"), panel_year)

    def place(self) -> DataFrame:
        return read_place(self.spark, self.path("place"))

    def polygon_event(self, start=None, end=None) -> DataFrame:
        return read_polygon_event(self.spark, self.path("polygon_event"), start, end)

    def household_edge(self) -> DataFrame:
        return read_household_edge(self.spark, self.path("household_edge"))

    def project(self) -> DataFrame:
        return read_project(self.spark, self.path("project"))

    def report_request(self) -> DataFrame:
        return read_report_request(self.spark, self.path("report_request"))
