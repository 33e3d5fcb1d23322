"""Date and time features of a ``TIMESTAMP_NTZ`` click time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    dayofmonth,
    dayofyear,
    expr,
    last_day,
    lit,
    lpad,
    minute,
    month,
    pmod,
    second,
    weekday,
    when,
    year,
)

# The most and least frequent hours of the day in the test set.
PEAK_TEST_HOURS = (4, 5, 9, 10, 13, 14)
OFF_PEAK_TEST_HOURS = (6, 11, 15)

SECONDS_PER_DAY = 86_400


def hour_band(hour: Column) -> Column:
    """Return 1 for peak test hours, 2 for off-peak test hours and 3 for all other hours."""
    return (
        when(hour.isin(*PEAK_TEST_HOURS), 1)
        .when(hour.isin(*OFF_PEAK_TEST_HOURS), 2)
        .otherwise(3)
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds between 1970-01-01 00:00:00 and the timestamp."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def days_to_month_end(timestamp: Column) -> Column:
    return datediff(last_day(timestamp), timestamp)


def text_parts(timestamp: Column) -> Column:
    """Return year, month, day, hour, minute and second as an array of zero-padded strings.

    ``date_format`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    fields = (
        (year, 4),
        (month, 2),
        (dayofmonth, 2),
        (F.hour, 2),
        (minute, 2),
        (second, 2),
    )
    return array(
        *(
            lpad(extract(timestamp).cast("string"), width, "0")
            for extract, width in fields
        )
    )


def with_time_features(
    clicks_df: DataFrame, time_column: str = "click_time"
) -> DataFrame:
    """Add all time columns that features depend on. Catalyst prunes the unused ones.

    ``wday`` and ``dow`` are common aliases for the day of the week, with Monday as 0.
    """
    timestamp = col(time_column)
    # Use arithmetic because Spark's hour, minute and second functions each allocate a calendar object per row.
    second_of_day = pmod(epoch_seconds(timestamp), lit(SECONDS_PER_DAY)).cast("int")
    hour = (second_of_day / 3600).cast("int")
    return clicks_df.withColumns(
        {
            "day": dayofmonth(timestamp),
            "hour": hour,
            "minute": (second_of_day / 60).cast("int") % 60,
            "second": second_of_day % 60,
            "wday": weekday(timestamp),
            "dow": weekday(timestamp),
            "doy": dayofyear(timestamp),
            "in_test_hh": hour_band(hour),
            "epoch_seconds": epoch_seconds(timestamp),
        }
    )
