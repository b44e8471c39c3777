"""Date and time conversions in the site's time zone, independent of the session time zone."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit

SITE_TIMEZONE = "Europe/Oslo"


def local_time(epoch_seconds: str, timezone: str = SITE_TIMEZONE) -> Column:
    """Convert an epoch seconds column to local time in ``timezone``, as TIMESTAMP_NTZ."""
    utc_sql = (
        f"timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return convert_timezone(lit("UTC"), lit(timezone), expr(utc_sql))


def local_date(epoch_seconds: str, timezone: str = SITE_TIMEZONE) -> Column:
    """Convert an epoch seconds column to the calendar date in ``timezone``."""
    return local_time(epoch_seconds, timezone).cast("date")


def epoch_to_date(epoch_seconds: int, timezone: str = SITE_TIMEZONE) -> date:
    """Convert a single epoch timestamp to the calendar date in ``timezone``."""
    return datetime.fromtimestamp(epoch_seconds, ZoneInfo(timezone)).date()


def start_of_day_epoch(day: date, timezone: str = SITE_TIMEZONE) -> int:
    """Return the start of ``day`` in ``timezone``, in epoch seconds."""
    return int(datetime.combine(day, time.min, ZoneInfo(timezone)).timestamp())
