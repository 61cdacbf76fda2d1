"""Honouring opt-outs: all stored device tables without the rows of listed devices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.sizing import broadcast_if_small, materialize
from footfall.sources import schemas as S
from footfall.sources.pixel_lines import line_id
from footfall.sources.versions import Version, add_version, read_version

# Where each table names devices.
DEVICE_IDS = {
    "exposure_log": lambda: [F.col("id")],
    "pixel_log_line": lambda: [line_id()],
    "daily_device": lambda: [F.col("advertiser_id")],
    "polygon_event": lambda: [F.col("advertiser_id")],
    "household_edge": lambda: [F.col("maid"), F.col("other_maid")],
}


def same_device(id_column: Column) -> Column:
    """An id without regard to the case of A-Z and to white space at its ends; null when nothing is left."""
    trimmed = F.translate(F.btrim(id_column, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(trimmed != "", trimmed)


def without_devices(table: DataFrame, ids: list[Column], erased: DataFrame) -> DataFrame:
    """Rows of ``table`` none of whose ids is in ``erased.device``; all others stay as stored."""
    for id_column in ids:
        table = table.join(erased, same_device(id_column) == F.col("device"), "left_anti")
    return table


def erase_devices(tables: dict[str, DataFrame], devices: DataFrame, root: str) -> tuple[Version, DataFrame]:
    """Write all five device tables anew, as the next version under ``root``, and report each one's rows.

    ``devices`` has the ids to erase in its first column; null and blank ones
    match nothing.  The tables switch together: until the last one is written,
    readers of ``root`` see the version before.  Returns the version and
    table_name, rows_before, rows_removed and rows_after.
    """
    spark = devices.sparkSession
    erased = broadcast_if_small(materialize(
        devices.select(same_device(F.col(devices.columns[0])).alias("device")).where("device is not null").distinct()))
    kept = {name: without_devices(tables[name], ids(), erased) for name, ids in DEVICE_IDS.items()}
    version = add_version(spark, root, kept, S.TABLE_PARTITIONS)
    # Five rows, counted from the files' footers.
    counts = [(name, tables[name].count(), read_version(spark, root, version, name, tables[name].schema).count())
              for name in DEVICE_IDS]
    return version, spark.createDataFrame(
        [(name, before, before - after, after) for name, before, after in counts],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
