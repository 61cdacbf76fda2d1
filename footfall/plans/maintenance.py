"""Jobs that write tables: exports, catalogs, ingest, merges and backfills.

Each writer is idempotent: rerunning it with the same input leaves the same
table, because it replaces whole partitions or inserts only absent keys.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.keys import as_date, day_key
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.panel import daily_device_compaction
from footfall.operators.sizing import broadcast_when_small, materialize
from footfall.plans import report as R
from footfall.plans.batch import batch_reports
from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S
from footfall.sources.pixel_lines import parse_pixel_lines, quarantine_reasons
from footfall.sources.sinks import (
    append_missing, path_exists, rename_path, empty_partitions, replace_partitions, replace_rows, replace_table, with_run_time,
)
from footfall.sources.versions import add_version, find_version, read_version, upsert

POLYGON_EVENT_COLUMNS = [f.name for f in S.POLYGON_EVENT.fields]


def audience_export(inputs: ReportInputs, prefix: str, tag: str, project_id: int, start, end,
                    households: bool = False, panel_year: int = 2020) -> DataFrame:
    """Write each audience of a report as table ``<prefix>_<audience>``.

    Returns the union of the tables as read back: (audience, id).
    """
    aud = R.build_audiences(inputs, tag, project_id, start, end, households, panel_year)
    parts = []
    for _, name, df in aud.named():
        table = replace_table(df.select("id"), f"{prefix}_{name}")
        parts.append(table.select(F.lit(name).alias("audience"), "id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conversion_zone_catalog(place: DataFrame, project: DataFrame, table: str) -> DataFrame:
    """Every project's conversion places written as one table (replaced on rerun)."""
    return replace_table(Z.zone_catalog(place, project), table)


def compact_daily_device(panel: DataFrame, root: str) -> DataFrame:
    """The compacted panel, partitioned by year, month and day, as the next version under ``root``; read back.

    A version holds exactly the days that the panel has now.
    """
    compacted = daily_device_compaction(panel)
    version = add_version(panel.sparkSession, root, {"daily_device": compacted}, S.TABLE_PARTITIONS)
    return read_version(panel.sparkSession, root, version, "daily_device", compacted.schema).select(
        "advertiser_id", "app_id", "os", "event_count", "countries",
        F.col("year").cast("smallint"), F.col("month").cast("tinyint"), F.col("day").cast("tinyint"))


def _read_sightings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.POLYGON_EVENT).parquet(path).select(*POLYGON_EVENT_COLUMNS)


def backfill_visit_partitions(events: DataFrame, start, end, path: str) -> DataFrame:
    """Replace the target's load-day partitions start..end by deduplicated sightings.

    Partitions outside the range keep their content.  Returns the range's rows.
    """
    lo, hi = day_key(as_date(start)), day_key(as_date(end))
    rows = Z.visit_window_events(events, start, end).dropDuplicates(["event_id"])
    spark = events.sparkSession
    if path_exists(spark, path):
        # Days the source no longer has: at most one small value per day of the range.
        held = _read_sightings(spark, path).where(F.col("d").between(lo, hi)).select("d").distinct()
        stale = [row[0] for row in held.join(rows.select("d").distinct(), "d", "left_anti").collect()]
        empty_partitions(spark, path, rows.schema, "d", stale)
    replace_partitions(rows, path, ["d"])
    return _read_sightings(spark, path).where(F.col("d").between(lo, hi))


def merge_sightings(events: DataFrame, path: str, days: list[dt.date | str | None] | None = None) -> None:
    """Insert sightings whose event_id the target lacks (one row per event_id).

    ``days`` restricts the source to some load days (dates, or keys as stored).  Merging a day again adds
    nothing, and merging a set of days at once equals merging them one by
    one in ascending order, because repeated deliveries are identical rows.
    """
    source, scope = events, None
    if days is not None:
        # repeated deliveries are identical rows, so they share the load day:
        # only the target partitions of these days can hold a match
        scope = F.col("d").isin([day_key(d) if isinstance(d, dt.date) else d for d in days if d is not None])
        if None in days:
            scope = scope | F.col("d").isNull()
        source = source.where(scope)
    append_missing(path, source.dropDuplicates(["event_id"]), ["event_id"], ["d"], scope)


def read_merged_sightings(spark: SparkSession, path: str) -> DataFrame:
    return _read_sightings(spark, path)


def ingest_pixel_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Parse raw log lines into a table partitioned by UTC day; quarantine bad lines.

    Rows without a timestamp land in the null-day partition.  Short rows and
    unparseable times also go to the quarantine table with their reasons.
    Ingesting a file again replaces its rows; rows of other files stay.
    """
    spark = lines.sparkSession
    parsed = parse_pixel_lines(lines).withColumn("day", F.to_date("timestamp"))
    replace_rows(parsed, table_path, "day", "file_name", lines)
    log_day = F.try_to_date(F.regexp_extract("file_name", r"(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")
    quarantined = quarantine_reasons(lines).withColumn("log_day", log_day)
    replace_rows(quarantined, quarantine_path, "log_day", "file_name", lines)
    return spark.read.parquet(table_path).select(
        "file_name", F.col("line_no").cast("int"), "timestamp", "id", "type", "guid", F.col("day").cast("date"))


def conversion_sightings(inputs: ReportInputs, tag: str, project_id: int) -> DataFrame:
    """Distinct (id, d) of exposed non-null devices seen in a conversion polygon.

    The exposed devices are written once here, for all days taken from the result.
    """
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    exposed, small = broadcast_when_small(
        materialize(A.exposed_devices(inputs.exposure_log, tag).where(F.col("id").isNotNull())))
    in_zone = inputs.polygon_event.join(Z.zone_polygons(zones), "polygon_id", "left_semi")
    return A.members_rows(in_zone, "advertiser_id", exposed, "d", small_audience=small)


CONVERTED_DDL = "id string, first_d string"


def convert_days(sightings: DataFrame, start, end, path: str) -> None:
    """Add the devices first converted on the load days start..end to the running table.

    ``sightings`` are the campaign's ``conversion_sightings``.  The table is
    partitioned by first_d and holds each device once, on its first day:
    devices of earlier partitions are left out, those that a late sighting moves to
    an earlier day leave the later one, and days without devices are emptied.
    So processing days again, one by one or at once, gives the same table.
    """
    spark = sightings.sparkSession
    lo, hi = day_key(as_date(start)), day_key(as_date(end))
    firsts = sightings.where(F.col("d").between(lo, hi)).groupBy("id").agg(F.min("d").alias("first_d"))
    if path_exists(spark, path):
        held = spark.read.schema(CONVERTED_DDL).parquet(path).select("id", "first_d")
        firsts = materialize(firsts.join(held.where(F.col("first_d") < lo), "id", "left_anti"))
        later = held.where(F.col("first_d") > hi)
        # Days, one row each.
        moved = materialize(later.join(firsts.select("id"), "id", "left_semi").select("first_d").distinct())
        stay = later.join(F.broadcast(moved), "first_d", "left_semi").join(firsts.select("id"), "id", "left_anti")
        firsts = materialize(firsts.unionByName(stay.select("id", "first_d")))
        touched = held.where(F.col("first_d").between(lo, hi)).select("first_d").unionByName(moved).distinct()
        emptied = touched.join(firsts.select("first_d").distinct(), "first_d", "left_anti")
        empty_partitions(spark, path, firsts.schema, "first_d", [row[0] for row in emptied.collect()])
    replace_partitions(firsts, path, ["first_d"])


def convert_day(sightings: DataFrame, day, path: str) -> None:
    """Add the devices first converted on one load day; see ``convert_days``."""
    convert_days(sightings, day, day, path)


def read_converted_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONVERTED_DDL).parquet(path).select("id", "first_d")


RESULTS_DDL = "request_id bigint, position int, metric string, devices bigint, computed_at timestamp"


def upsert_report_results(rows: DataFrame, root: str) -> DataFrame:
    """Merge report rows into the results table under ``root``, keyed by (request_id, position)."""
    return upsert(root, "results", with_run_time(rows), ["request_id", "position"], RESULTS_DDL)


RESULT_ROWS = "request_id bigint, position int, metric string, devices bigint"


def add_report_version(inputs: ReportInputs, requests: DataFrame, root: str, panel_year: int = 2020) -> DataFrame:
    """Answer all requests and keep the rows as the next version under ``root``; return them with its number."""
    spark = requests.sparkSession
    result = batch_reports(inputs, requests, panel_year)
    version = add_version(spark, root, {"results": result.results, "rejected": result.rejected})
    return report_version(spark, root, number=version.number)


def report_version(spark: SparkSession, root: str, number: int | None = None, at: dt.datetime | None = None) -> DataFrame:
    """What the reports said in a version: by number, by a time (the newest completed by then), or the newest."""
    version = find_version(spark, root, number, at)
    rows = read_version(spark, root, version, "results", RESULT_ROWS)
    return rows.select(F.lit(version.number).cast("bigint").alias("version"), "*")


def ordered_requests(requests: DataFrame, chunk_size: int) -> DataFrame:
    """Requests numbered in (requested_at, request_id) order and cut into chunks.

    The request table is a small dimension, so one ordered window over it is cheap.
    """
    order = Window.orderBy("requested_at", "request_id")
    return requests.withColumn("chunk", F.floor((F.row_number().over(order) - 1) / chunk_size).cast("int"))


def run_reports_restartable(inputs: ReportInputs, requests: DataFrame, root: str, chunk_size: int = 10,
                            panel_year: int = 2020, stop_after: int | None = None) -> None:
    """Work through requests in order, committing each chunk with its completion records.

    All open requests are answered in one pass over the large tables.  A
    chunk's metric rows and one completion row per request stand in a staging
    folder of their own, which is renamed into ``root/committed`` in one step,
    so a stop leaves either all of a chunk or none of it.  Restarting skips
    requests with a completion record.  ``stop_after`` ends the run after
    that many chunks and answers only their requests.
    """
    spark = requests.sparkSession
    todo = ordered_requests(requests, chunk_size)
    committed = committed_records(spark, root)
    if committed is not None:
        todo = todo.join(committed.select("request_id"), "request_id", "left_anti")
    todo = materialize(todo)
    # one small number per chunk left
    chunks = sorted(row[0] for row in todo.select("chunk").distinct().collect())
    if not chunks:
        return
    if stop_after is not None:
        # answers that would not be committed are not worked out
        chunks = chunks[:stop_after]
        todo = todo.where(F.col("chunk").isin(chunks))
    result = batch_reports(inputs, todo.drop("chunk"), panel_year)
    metric_rows = result.results.select(
        F.lit("metric").alias("kind"), "request_id", "position", "metric", "devices",
        F.lit(None).cast("string").alias("reason"))
    done_rows = (
        todo.select("request_id").join(result.rejected, "request_id", "left")
        .select(F.lit("done").alias("kind"), "request_id", F.lit(None).cast("int").alias("position"),
                F.lit(None).cast("string").alias("metric"), F.lit(None).cast("bigint").alias("devices"),
                "reason")
    )
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    rows = metric_rows.unionByName(done_rows).join(todo.select("request_id", "chunk"), "request_id")
    replace_partitions(rows, staging, ["chunk"])
    for chunk in chunks:
        rename_path(spark, f"{staging}/chunk={chunk}", f"{root}/committed/chunk-{chunk:08d}-{uuid.uuid4().hex[:8]}")


COMMITTED_DDL = "kind string, request_id bigint, position int, metric string, devices bigint, reason string"


def committed_records(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, f"{root}/committed"):
        return None
    rows = spark.read.schema(COMMITTED_DDL).parquet(f"{root}/committed/*")
    return rows.where(F.col("kind") == "done")


def committed_results(spark: SparkSession, root: str) -> DataFrame:
    """The metric rows of every committed request."""
    rows = spark.read.schema(COMMITTED_DDL).parquet(f"{root}/committed/*")
    return rows.where(F.col("kind") == "metric").select(
        "request_id", "position", "metric", "devices")
