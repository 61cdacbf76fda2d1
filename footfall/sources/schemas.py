"""Fixed schemas of the input tables, applied on read (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

# Parsed pixel log: four fields bound by position.
EXPOSURE_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("guid", T.StringType()),
])

# Raw pixel log lines, one row per line of a CSV log file.
PIXEL_LOG_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Device panel; year/month/day are the partition columns.
DAILY_DEVICE = T.StructType([
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("os", T.ByteType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ByteType()),
    T.StructField("day", T.ByteType()),
])
DAILY_DEVICE_PARTITIONS = ["year", "month", "day"]

# Place catalog; source is the partition column.
PLACE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("polygon_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_key", T.StringType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("chain_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("naics", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("source", T.StringType()),
])
PLACE_PARTITIONS = ["source"]

# Sightings of devices inside polygons; d (yyyyMMdd string) is the partition column.
POLYGON_EVENT = T.StructType([
    T.StructField("created_on", T.TimestampType()),
    T.StructField("polygon_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("os", T.ByteType()),
    T.StructField("type_id", T.ByteType()),
    T.StructField("age", T.ShortType()),
    T.StructField("gps_accuracy", T.DoubleType()),
    T.StructField("d", T.StringType()),
])
POLYGON_EVENT_PARTITIONS = ["d"]

# Household links, already one row per (device, housemate).
HOUSEHOLD_EDGE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("ind_id", "maid", "os", "hh_id", "cookie", "other_maid", "other_os")
])

# Measurement projects and their place criteria.
PROJECT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("chain_id", T.LongType()),
    T.StructField("place_ids", T.ArrayType(T.LongType())),
    T.StructField("country_id", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
    T.StructField("org_id", T.LongType()),
])

# Stored report requests: the arguments of one campaign report each.
REPORT_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("guid_tag", T.StringType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("include_households", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Output of every report: one row per metric.
REPORT_ROW = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("devices", T.LongType()),
])

BATCH_REPORT_ROW = T.StructType([T.StructField("request_id", T.LongType())] + REPORT_ROW.fields)

TABLE_SCHEMAS = {
    "exposure_log": EXPOSURE_LOG,
    "pixel_log_line": PIXEL_LOG_LINE,
    "daily_device": DAILY_DEVICE,
    "place": PLACE,
    "polygon_event": POLYGON_EVENT,
    "household_edge": HOUSEHOLD_EDGE,
    "project": PROJECT,
    "report_request": REPORT_REQUEST,
}

TABLE_PARTITIONS = {
    "daily_device": DAILY_DEVICE_PARTITIONS,
    "place": PLACE_PARTITIONS,
    "polygon_event": POLYGON_EVENT_PARTITIONS,
    "household_edge": [],
}
