"""Cursor text: the saved watermark form ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``.

Parsing gives a UTC instant (the offset is part of the pattern, so the session
zone plays no part); formatting writes the six-digit fraction only when it is
not zero, so a value with zero or six fraction digits survives a round trip.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted cursor text.
CURSOR_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\+00:00$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_cursor(col) -> Column:
    """Cursor text to a UTC instant; null for any other form."""
    text = _c(col)
    return F.when(text.rlike(CURSOR_TEXT),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")))


def format_cursor(col) -> Column:
    """A UTC instant as cursor text; the session time zone must be UTC."""
    ts = _c(col)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                                           F.coalesce(fraction, F.lit("")), F.lit("+00:00")))


def cursor_text(value: datetime) -> str:
    """Python form of :func:`format_cursor`, for values the driver writes."""
    value = value.astimezone(timezone.utc) if value.tzinfo else value.replace(tzinfo=timezone.utc)
    base = value.strftime("%Y-%m-%d %H:%M:%S")
    if value.microsecond:
        base += f".{value.microsecond:06d}"
    return base + "+00:00"
