"""Row normalisation for comparing Spark and DuckDB results."""

import datetime
import decimal


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)
