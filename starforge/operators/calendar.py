"""The calendar dimension, generated rather than built from a cross join of digit tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import day_of_week, week_of_year
from starforge.model import CALENDAR_DAYS, CALENDAR_START


def build_dim_date(
    spark: SparkSession,
    start: str = CALENDAR_START,
    days: int = CALENDAR_DAYS,
    load_ts: _dt.datetime | None = None,
) -> DataFrame:
    """One row per day from ``start`` for ``days`` days; ``dim_date_id`` is the offset plus one.

    ``spark.range`` produces the offsets directly, in parallel, so no million-row product of
    digit tables is built and filtered. Date parts come from the date alone, never from the
    session time zone.
    """
    first = F.to_date(F.lit(start))
    offsets = spark.range(0, days, numPartitions=max(1, min(days // 2048, 64) or 1))
    fulldate = F.date_add(first, F.col("id").cast("int"))
    insert_date = F.lit(load_ts).cast("timestamp_ntz") if load_ts is not None else F.lit(None).cast("timestamp_ntz")
    return offsets.select(
        (F.col("id") + 1).cast("long").alias("dim_date_id"),
        fulldate.alias("fulldate"),
        day_of_week(fulldate).cast("int").alias("day_of_week"),
        F.dayofmonth(fulldate).cast("int").alias("day_of_month"),
        F.dayofyear(fulldate).cast("int").alias("day_of_year"),
        week_of_year(fulldate).cast("int").alias("week_of_year"),
        F.month(fulldate).cast("int").alias("month"),
        F.year(fulldate).cast("int").alias("year"),
        insert_date.alias("insert_date"),
    )
