"""Event-time parsing and time labels as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings carry their measurement time as local wall-clock text in this layout.
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The same layout as a pattern over the trimmed text.
WALL_CLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Gateways write local time at UTC-03:00 with no zone; adding this many seconds
# gives the UTC instant.
LOCAL_OFFSET_SECONDS = 3 * 3600


def event_time(text: Column | str) -> Column:
    """Parse wall-clock text into a timestamp, null when it cannot be read.

    Leading and trailing blanks are ignored. Junk such as ``n/a`` or an
    impossible date gives null instead of failing the query. The value is the
    wall-clock time itself, read in the session zone (UTC), with no shift.

    Only text of exactly the ``yyyy-MM-dd HH:mm:ss`` shape is cast; the cast
    then rejects impossible dates and times. This is as strict as parsing
    with the pattern and markedly cheaper on every reading.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WALL_CLOCK_SHAPE), trimmed.try_cast("timestamp"))


def wall_clock_epoch(ts: Column | str) -> Column:
    """Epoch seconds of a wall-clock timestamp read as UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def local_to_instant_seconds(ts: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """UTC epoch seconds of a local wall-clock timestamp at a fixed offset."""
    return wall_clock_epoch(ts) + F.lit(offset_seconds)


def hour_label(ts: Column | str) -> Column:
    """``HH:mm`` label of a timestamp."""
    return F.date_format(ts, "HH:mm")


def iso_label(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` label of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def report_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` label used in reports."""
    return F.date_format(ts, WALL_CLOCK_FORMAT)


def batch_label(ts: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` label, as used for versioned output names."""
    return F.date_format(ts, "yyyyMMdd_HHmmss")


def time_labels(ts: Column | str, prefix: str = "") -> list[Column]:
    """The labels a timestamp is shown with: hour, ISO, report text, batch name and epoch seconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        hour_label(ts).alias(f"{prefix}hour_label"),
        iso_label(ts).alias(f"{prefix}iso"),
        report_label(ts).alias(f"{prefix}report_time"),
        batch_label(ts).alias(f"{prefix}batch_label"),
        F.unix_seconds(ts).alias(f"{prefix}epoch_seconds"),
    ]


def utc_clock(at=None):
    """A run clock as an aware UTC datetime: ``at`` (naive values read as UTC) or now.

    Spark reads a naive datetime literal in the Python process's local zone,
    so clocks are made explicit before they become literals.
    """
    import datetime as dt

    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    return at if at.tzinfo is not None else at.replace(tzinfo=dt.timezone.utc)
