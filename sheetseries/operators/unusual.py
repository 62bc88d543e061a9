"""Readings far from what their series showed on its last days with data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..schemas import READING_COLUMNS, SERIES
from .joins import join_null_safe

#: The moments of a day's values: number, mean, sum of squared distances from it, and both ends.
_MOMENTS = "struct<n: bigint, mean: double, m2: double, low: double, high: double>"


def _with_day(total: Column, day: Column) -> Column:
    """Moments of two sets of values from those of each.

    Only differences of means are squared, never the values, so large values keep their digits.
    """
    n, apart = total.n + day.n, day.mean - total.mean
    return F.when(total.n == 0, day).when(day.n == 0, total).otherwise(F.struct(
        n.alias("n"), (total.mean + apart * day.n / n).alias("mean"),
        (total.m2 + day.m2 + apart * apart * total.n * day.n / n).alias("m2"),
        F.least(total.low, day.low).alias("low"), F.greatest(total.high, day.high).alias("high"))).cast(_MOMENTS)


def baselines(readings: DataFrame, days: int = 7) -> DataFrame:
    """For every series and date with data: number, mean and deviation of its values on the ``days`` dates with data before.

    Infinite values and NaN don't count, but a date that has only those is a date with data.  Readings are
    reduced to one row a day first, so a series meets in one place with as many rows as it has days.
    """
    value = F.col("value")
    finite = F.when(F.abs(value) < float("inf"), value)
    daily = readings.groupBy(*SERIES, "date").agg(F.struct(
        F.count(finite).alias("n"), F.avg(finite).alias("mean"), (F.var_pop(finite) * F.count(finite)).alias("m2"),
        F.min(finite).alias("low"), F.max(finite).alias("high")).cast(_MOMENTS).alias("day"))
    before = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(-days, -1)
    none = F.struct(F.lit(0).alias("n"), *[F.lit(0.0).alias(c) for c in ("mean", "m2", "low", "high")]).cast(_MOMENTS)
    total = daily.withColumn("total", F.aggregate(F.collect_list("day").over(before), none, _with_day))
    same = F.col("total.low") == F.col("total.high")  # then rounding must not make up a deviation
    return total.select(
        *SERIES, "date", F.col("total.n").alias("baseline_count"),
        F.when(same, F.col("total.low")).otherwise(F.col("total.mean")).alias("baseline_mean"),
        F.when(same, 0.0).when(F.col("total.n") > 1, F.sqrt(F.col("total.m2") / (F.col("total.n") - 1))).alias("baseline_sd"))


def unusual_readings(readings: DataFrame, days: int = 7, least: int = 7, distance: float = 3.0) -> DataFrame:
    """Readings more than ``distance`` deviations from the mean of their baseline, if that has ``least`` values.

    An infinite value is always unusual then, NaN never.  If all values of the baseline are equal, every other
    value is unusual.  The stored columns stay as they are, blank regions too.
    """
    rows = readings.select(*READING_COLUMNS).withColumnRenamed("region", "own_region").withColumn(
        "region", blank_to_null("own_region")).withColumn("date", F.to_date("ts_utc"))
    base = baselines(rows, days).where(F.col("baseline_count") >= least)
    value = F.col("value")
    far = (F.abs(value) == float("inf")) | (F.abs(value - F.col("baseline_mean")) > distance * F.col("baseline_sd"))
    found = join_null_safe(rows.where(~F.isnan(value)), base, [*SERIES, "date"]).where(far)
    return found.drop("region", "date").withColumnRenamed("own_region", "region").select(
        *READING_COLUMNS, "baseline_count", "baseline_mean", "baseline_sd")
