"""Restartable sinks for streaming pipelines.

Progress and operator state live in the caller's checkpoint folder, so a
stopped query resumes where it left off.  Appends go to a Parquet file sink
(exactly once through its commit log).  Updated aggregates are written as a
change log, one folder per micro-batch that a replay overwrites; the final
table keeps the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_append(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append new rows to a Parquet sink and stop once the input is consumed."""
    (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start().awaitTermination()
    )


def run_changelog(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Write each micro-batch's updated rows under ``sink/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id:012d}")

    (
        stream.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start().awaitTermination()
    )


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in a change log."""
    log = spark.read.parquet(sink)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return log.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "batch_id")
