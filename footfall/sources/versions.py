"""Tables kept as versions: each is written beside the others and becomes visible in one step.

A version's files stand in a folder of their own.  It exists once a commit, an
empty file that names its number, time and folder, has been created; a write
that stops earlier leaves nothing for readers.  Versions never change.  One
writer at a time may add to a root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.sinks import gathered, hadoop_path, path_exists

COMMITS = "_commits"


@dataclass(frozen=True, order=True)
class Version:
    number: int
    completed: dt.datetime
    folder: str


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All versions of a root, oldest first."""
    if not path_exists(spark, f"{root}/{COMMITS}"):
        return []
    fs, path = hadoop_path(spark, f"{root}/{COMMITS}")
    found = []
    for status in fs.listStatus(path):
        number, micros, folder = status.getPath().getName().split("-", 2)
        completed = dt.datetime.fromtimestamp(int(micros) / 1e6, dt.timezone.utc)
        found.append(Version(int(number), completed, folder))
    return sorted(found)


def add_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                partitions: dict[str, list[str]] | None = None) -> Version:
    """Write all ``tables`` and make them visible together as the next version."""
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        by = (partitions or {}).get(name)
        writer = gathered(table, by).write.partitionBy(*by) if by else table.write
        writer.parquet(f"{root}/{folder}/{name}")
    number = max([version.number for version in versions(spark, root)], default=0) + 1
    completed = dt.datetime.now(dt.timezone.utc)
    fs, path = hadoop_path(spark, f"{root}/{COMMITS}/{number:08d}-{int(completed.timestamp() * 1e6)}-{folder}")
    fs.create(path, False).close()
    return Version(number, completed, folder)


def find_version(spark: SparkSession, root: str, number: int | None = None, at: dt.datetime | None = None) -> Version:
    """The version of this number, the newest completed by ``at``, or the newest; an error if there is none."""
    found = [version for version in versions(spark, root)
             if (number is None or version.number == number) and (at is None or version.completed <= at)]
    if not found:
        raise LookupError(f"no such version in {root}: number {number}, completed by {at}")
    return found[-1]


def read_version(spark: SparkSession, root: str, version: Version, table: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/{version.folder}/{table}")


def upsert(target_root: str, table: str, source: DataFrame, keys: list[str], schema_ddl: str) -> DataFrame:
    """Merge ``source`` into the newest version of a table by ``keys``, as a new version.

    Rows whose key occurs in the source are replaced, others kept.  Readers see
    the table as it was until the merged one is whole.
    """
    spark = source.sparkSession
    merged = source
    if versions(spark, target_root):
        before = read_version(spark, target_root, find_version(spark, target_root), table, schema_ddl)
        merged = before.join(source.select(*keys).distinct(), keys, "left_anti").unionByName(source)
    version = add_version(spark, target_root, {table: merged})
    return read_version(spark, target_root, version, table, schema_ddl)
