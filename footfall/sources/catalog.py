"""Catalog registration of existing Parquet folders as external tables.

The tables are declared over the files where they lie: dropping or
re-creating the catalog entry never moves or deletes data.  Partition
folders are discovered with RECOVER PARTITIONS.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from footfall.sources import schemas as S


@dataclass(frozen=True)
class ExternalTable:
    name: str
    location: str
    schema: T.StructType
    partition_cols: tuple[str, ...] = ()


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_table(spark: SparkSession, table: ExternalTable) -> None:
    """Replace the catalog entry ``table.name`` with one over ``table.location``.

    An entry that owns its files is refused: dropping it would delete them.
    """
    if spark.catalog.tableExists(table.name) and spark.catalog.getTable(table.name).tableType == "MANAGED":
        raise ValueError(f"{table.name} is a managed table; its files would be lost")
    spark.sql(f"DROP TABLE IF EXISTS `{table.name}`")
    partitioned = f"PARTITIONED BY ({', '.join(table.partition_cols)})" if table.partition_cols else ""
    location = table.location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE `{table.name}` ({_ddl_columns(table.schema)}) USING parquet "
        f"{partitioned} LOCATION '{location}'"
    )
    if table.partition_cols:
        spark.sql(f"ALTER TABLE `{table.name}` RECOVER PARTITIONS")


def source_tables(locations: dict[str, str], prefix: str = "") -> list[ExternalTable]:
    """The panel, place, sighting and household tables over the given folders."""
    return [
        ExternalTable(prefix + name, locations[name], S.TABLE_SCHEMAS[name], tuple(S.TABLE_PARTITIONS[name]))
        for name in ("daily_device", "place", "polygon_event", "household_edge")
    ]


def register_source_tables(spark: SparkSession, locations: dict[str, str], prefix: str = "") -> DataFrame:
    """Register the four source tables; one row per table with partition and row counts."""
    stats = []
    for table in source_tables(locations, prefix):
        register_external_table(spark, table)
        partitions = spark.sql(f"SHOW PARTITIONS `{table.name}`").count() if table.partition_cols else 0
        rows = spark.table(table.name).count()
        stats.append((table.name, partitions, rows))
    return spark.createDataFrame(stats, "table_name string, partitions bigint, row_count bigint")
