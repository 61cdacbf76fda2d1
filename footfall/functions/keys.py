"""Device-id, campaign and day-key expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device id sent by devices with ad tracking switched off: a hot key everywhere.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"

DAY_KEY_FORMAT = "yyyyMMdd"


def day_key(day: dt.date) -> str:
    """A date as the eight-digit load-day key used by the sighting table."""
    return day.strftime("%Y%m%d")


def as_date(value: dt.date | str) -> dt.date:
    """Accept ISO strings or dates for date parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_key_to_date(col: Column) -> Column:
    """yyyyMMdd string -> date (null when it is not a valid key)."""
    return F.try_to_date(col, DAY_KEY_FORMAT)


def contains_tag(guid: Column, tag: str) -> Column:
    """Literal, case-sensitive substring test; a null guid never matches.

    ``%`` and ``_`` have no special meaning and an empty tag matches every
    non-null guid.  Spark pushes this down to the scan as StringContains.
    """
    return guid.contains(F.lit(tag))


def campaign_code(guid: Column) -> Column:
    """Campaign code of a ``px-<code>-...`` guid; null for other forms."""
    code = F.regexp_extract(guid, r"^px-([^-]+)-", 1)
    return F.when(code != "", code)


def normal_id(col: Column) -> Column:
    """Id with surrounding white space removed and lower-cased; null when empty."""
    trimmed = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)
