"""Day types: weekday versus weekend or public holiday.

The holiday list is data (a small calendar table), not code: a day is
``HOLIDAY_OR_WEEKEND`` when it is a Saturday or Sunday or is listed in the
calendar, otherwise ``WEEKDAY``.  Text that is not a valid ``yyyyMMdd`` date is
a ``WEEKDAY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two labels stored in the statistics table.
HOLIDAY_OR_WEEKEND = "HOLIDAY_OR_WEEKEND"
WEEKDAY = "WEEKDAY"


def ymd_date(ymd: Column) -> Column:
    """``yyyyMMdd`` text to DATE; null when it is not exactly a valid date."""
    return F.when(ymd.rlike(r"^[0-9]{8}$"), F.try_to_date(ymd, "yyyyMMdd"))


def day_of_week(ymd: Column) -> Column:
    """ISO day of week of ``yyyyMMdd`` text: 1 = Monday ... 7 = Sunday, null if invalid."""
    return (F.weekday(ymd_date(ymd)) + 1).cast("int")


def label_day_type(is_weekend: Column, is_holiday: Column) -> Column:
    return F.when(F.coalesce(is_weekend, F.lit(False)) | F.coalesce(is_holiday, F.lit(False)),
                  F.lit(HOLIDAY_OR_WEEKEND)).otherwise(F.lit(WEEKDAY))


def holiday_days(holidays: DataFrame, ymd_col: str = "holiday_ymd") -> DataFrame:
    """Distinct holiday dates; a date listed for two holidays counts once."""
    return holidays.select(F.col(ymd_col).alias("_holiday_ymd")).where(
        F.col("_holiday_ymd").isNotNull()).distinct()


def day_type_table(days: DataFrame, holidays: DataFrame, ymd_col: str = "ymd") -> DataFrame:
    """Label each distinct day: ymd, day_of_week, is_holiday, day_type.

    ``days`` is reduced to its distinct ``ymd`` values first, so the calendar join
    runs over one row per day, never over the fact rows.
    """
    distinct_days = days.select(F.col(ymd_col).alias("ymd")).distinct()
    hol = holiday_days(holidays)
    labelled = distinct_days.join(hol, distinct_days["ymd"] == hol["_holiday_ymd"], "left")
    dow = day_of_week(F.col("ymd"))
    return labelled.select(
        "ymd",
        dow.alias("day_of_week"),
        F.col("_holiday_ymd").isNotNull().alias("is_holiday"),
        label_day_type(dow >= 6, F.col("_holiday_ymd").isNotNull()).alias("day_type"),
    )


def with_day_type(df: DataFrame, holidays: DataFrame, ymd_col: str = "ymd",
                  max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach ``day_type`` to rows keyed by ``yyyyMMdd`` text.

    The weekend test is arithmetic on the date; the holiday test is a left join
    to the distinct calendar dates.  A calendar holds at most one row per day of
    its span, and it is broadcast only after its row count is checked.
    """
    from dockflow.operators.joins import broadcast_if_small

    hol = broadcast_if_small(holiday_days(holidays), max_broadcast_rows)
    joined = df.join(hol, df[ymd_col] == hol["_holiday_ymd"], "left")
    return joined.withColumn(
        "day_type",
        label_day_type(day_of_week(F.col(ymd_col)) >= 6, F.col("_holiday_ymd").isNotNull()),
    ).drop("_holiday_ymd")
