"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def month_label(day: Column) -> Column:
    """Format a date as "YYYY-MM", or return "unknown" for null."""
    first_of_month = F.trunc(day, "month").cast("string")
    return F.coalesce(
        F.left(first_of_month, F.length(first_of_month) - len("-01")), F.lit("unknown")
    )
