"""Time helpers: sighting instants and their snapshot dates."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def local_date(instant: Column, zone: Column, session_zone: str) -> Column:
    """The calendar date of an instant in an IANA time zone given per row.

    The instant is first rendered as wall-clock time in the session zone, then converted to the
    target zone, so the result does not depend on the session setting.
    """
    wall = instant.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(session_zone), zone, wall).cast("date")


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from `earlier` to `later`, as a fraction (microsecond precision)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(1_000_000.0)
