"""Monthly and daily series: trailing totals, changes, anomalies, forecasts.

Series are built from counts, so their size is bounded by the calendar span
times the number of groups, not by the input size.  Windows partition by the
group key over that bounded series; statistics per group are aggregated and
joined back instead of collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import month_start
from cityblotter.session import ensure_checkpoint_dir


def month_index(month: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    return F.year(month) * 12 + F.month(month) - 1


def monthly_counts(df: DataFrame, group: Sequence[Column], date: Column, n: str = "n") -> DataFrame:
    """Rows per group and calendar month (first day of the month)."""
    return df.groupBy(*group, month_start(date).alias("month")).agg(F.count(F.lit(1)).alias(n))


def trailing_total(
    series: DataFrame, group: Sequence[str], months: int, n: str = "n", out: str = "trailing"
) -> DataFrame:
    """Sum of ``n`` over each month and the ``months - 1`` calendar months before it.

    The frame is a range over the month index, so months with no row add 0.
    """
    w = (
        Window.partitionBy(*group)
        .orderBy(month_index(F.col("month")))
        .rangeBetween(-(months - 1), 0)
    )
    return series.withColumn(out, F.sum(n).over(w))


def change_from_previous_month(series: DataFrame, group: Sequence[str], n: str = "n") -> DataFrame:
    """``previous_n`` (0 when the month before has no row) and ``change``."""
    w = Window.partitionBy(*group).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_n = F.lag(n).over(w)
    previous = F.when(F.add_months(prev_month, 1) == F.col("month"), prev_n).otherwise(F.lit(0))
    return (
        series.withColumn("previous_n", previous.cast("bigint"))
        .withColumn("change", (F.col(n) - F.col("previous_n")).cast("bigint"))
    )


def high_days(daily: DataFrame, group: Sequence[str], threshold: float, n: str = "n") -> DataFrame:
    """Days whose count is more than ``threshold`` population standard deviations
    above their group's daily mean; groups with zero spread give no rows."""
    stats = daily.groupBy(*group).agg(F.avg(n).alias("mean"), F.stddev_pop(n).alias("sd"))
    return (
        daily.join(stats, on=list(group))
        .where(F.col("sd") > 0)
        .withColumn("z", (F.col(n) - F.col("mean")) / F.col("sd"))
        .where(F.col("z") > threshold)
    )


def fill_month_gaps(series: DataFrame, group: Sequence[str], n: str = "n") -> DataFrame:
    """Add a zero row for every missing month between a group's first and last."""
    span = series.groupBy(*group).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = span.select(
        *group,
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return months.join(series, on=[*group, "month"], how="left").withColumn(n, F.coalesce(F.col(n), F.lit(0)))


def seasonal_trend_forecast(series: DataFrame, group: Sequence[str], horizon_year: Column | None = None,
                            n: str = "n") -> DataFrame:
    """Forecast each month of the year after the last observed one, per group.

    The model is a least-squares linear trend over the month index times a
    multiplicative month-of-year factor (the mean ratio of actual to trend in
    that calendar month).  Everything is computed with aggregates: no group's
    history is gathered into one task or onto the driver.

    The monthly series is small (groups x months) and feeds several branches,
    so it is checkpointed once to the shared checkpoint folder; otherwise the
    optimizer folds each branch's aggregate back onto the raw scan.
    """
    ensure_checkpoint_dir(series.sparkSession)
    staged = series.persist()
    series = staged.checkpoint(eager=True)
    staged.unpersist()
    full = fill_month_gaps(series, group, n).withColumn("t", month_index(F.col("month")).cast("double"))
    fit = full.groupBy(*group).agg(
        F.regr_slope(F.col(n).cast("double"), "t").alias("slope"),
        F.regr_intercept(F.col(n).cast("double"), "t").alias("intercept"),
        F.avg(F.col(n).cast("double")).alias("level"),
    )
    trend_expr = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("level"))
    with_trend = full.join(fit, on=list(group)).withColumn("trend", trend_expr)
    seasonal = with_trend.where(F.col("trend") > 0).groupBy(*group, F.month("month").alias("moy")).agg(
        F.avg(F.col(n) / F.col("trend")).alias("seasonal_factor")
    )
    last_year = series.agg(F.max(F.year("month")).alias("_last_year"))
    future = fit.crossJoin(F.broadcast(last_year)).select(
        *group, "slope", "intercept", "level",
        F.explode(F.sequence(
            F.make_date(F.col("_last_year") + 1, F.lit(1), F.lit(1)),
            F.make_date(F.col("_last_year") + 1, F.lit(12), F.lit(1)),
            F.expr("INTERVAL 1 MONTH"),
        )).alias("month"),
    ).withColumn("t", month_index(F.col("month")).cast("double"))
    return (
        future.withColumn("trend_n", F.greatest(trend_expr, F.lit(0.0)))
        .withColumn("moy", F.month("month"))
        .join(seasonal, on=[*group, "moy"], how="left")
        .withColumn("seasonal_factor", F.coalesce(F.col("seasonal_factor"), F.lit(1.0)))
        .withColumn("forecast_n", F.col("trend_n") * F.col("seasonal_factor"))
        .select(*group, "month", "forecast_n", "trend_n", "seasonal_factor")
    )
