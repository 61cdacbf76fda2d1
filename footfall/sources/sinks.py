"""Writers: table replacement, partition replacement, appends and upserts.

Every writer takes its destination from the caller; nothing is written to a
fixed name or path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators.sizing import broadcast_if_small, materialize

# Folder name of the partition whose column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace the catalog table ``name`` with ``df`` and read it back.

    The table lives at ``path`` (default: ``tables/<name>`` in the warehouse),
    so files left by an earlier session are replaced, not refused.
    """
    warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
    location = path or f"{warehouse}/tables/{name}"
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def gathered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of one table partition in one task, so a small partition is one file; large ones stay split."""
    return df.hint("rebalance", *[F.col(c) for c in partition_cols]).sortWithinPartitions(*partition_cols)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are."""
    (
        gathered(df, partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_rows(df: DataFrame, path: str, partition_col: str, source_col: str, sources: DataFrame) -> None:
    """Replace all rows that came from ``sources``; rows of other sources stay.

    A source is a value of ``source_col``, such as the name of an ingested file.
    Rewritten are the partitions that ``df`` touches and those that hold rows of
    these sources so far, also when none are left for them.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        named = broadcast_if_small(materialize(sources.select(F.col(source_col).alias("_source")).distinct()))
        same = F.col(source_col).eqNullSafe(F.col("_source"))
        df = materialize(df)
        held = stored.join(named, same, "left_semi").select(F.col(partition_col).alias("_touched"))
        # At most one row per partition.
        touched = materialize(held.unionByName(df.select(F.col(partition_col).alias("_touched"))).distinct())
        others = stored.join(F.broadcast(touched), F.col(partition_col).eqNullSafe(F.col("_touched")), "left_semi") \
            .join(named, same, "left_anti")
        df = materialize(others.unionByName(df))
        left = df.select(F.col(partition_col).alias("_left")).distinct()
        emptied = touched.join(left, F.col("_touched").eqNullSafe(F.col("_left")), "left_anti")
        empty_partitions(spark, path, df.schema, partition_col, [row[0] for row in emptied.collect()])
    replace_partitions(df, path, [partition_col])


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: list) -> None:
    """Replace single partitions by ones without rows."""
    fields = T.StructType([field for field in schema if field.name != column])
    for value in values:
        folder = NULL_PARTITION if value is None else value
        spark.createDataFrame([], fields).write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as Spark itself reaches it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on file systems that support it (HDFS, local); raises when it fails."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def append_missing(target_path: str, source: DataFrame, keys: list[str], partition_cols: list[str],
                   target_scope=None) -> None:
    """Append source rows whose key is not yet in the target (insert-if-absent).

    ``target_scope`` is an optional filter on the target's partition columns
    that is known to hold every possible match, so only those partitions
    are read for the comparison.
    """
    spark = source.sparkSession
    new = source
    if path_exists(spark, target_path):
        existing = spark.read.schema(source.schema).parquet(target_path)
        if target_scope is not None:
            existing = existing.where(target_scope)
        new = source.join(existing.select(*keys), keys, "left_anti")
    # an append leaves the files it is compared with, so the rows are written as they come
    gathered(new, partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(target_path)


def with_run_time(df: DataFrame, col: str = "computed_at") -> DataFrame:
    return df.withColumn(col, F.current_timestamp())
