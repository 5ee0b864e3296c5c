"""Forecast daily online units per product category."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import Period, day_of
from orderloom.operators.joins import salted_join
from orderloom.session import checkpoint
from orderloom.sources.order_book import OrderBook

# A day is a sales peak if it exceeds the centred rolling median for the same weekday by this factor.
_PEAK_FACTOR = 1.25
_NEARBY_WEEKS = 4
# Time decay scale: an observation this old has about a quarter of yesterday's weight.
_AGE_SCALE_DAYS = 730


def category_demand_forecast(
    book: OrderBook, start_date: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual units per category for ``days`` days from ``start_date``.

    The forecast is a linear trend per category multiplied by a weekday seasonality shared by all categories.
    Both are fitted on all non-peak days before ``start_date``, so past sales peaks do not inflate the forecast.
    The trend fit gives older days less weight.
    """
    start = datetime.combine(start_date, time.min)
    first_order_time = (
        book.orders.filter("online_flag").agg(F.min("order_date")).first()[0] or start
    )
    period = Period(min(first_order_time, start), start + timedelta(days=days))
    demand = checkpoint(
        daily_units(book, period).withColumns(
            {
                "weekday": F.dayofweek("day"),
                "days_ahead": F.datediff("day", F.lit(start_date)),
            }
        )
    )
    history = demand.filter(F.col("days_ahead") < 0)
    weekday_levels = _non_peak_days(history)
    trends = _fit_trend_lines(
        history.join(weekday_levels, "day").filter(F.col("weekday_level") > 0)
    )
    forecast = (F.col("intercept") + F.col("slope") * F.col("days_ahead")) * F.col(
        "weekday_level"
    )
    return (
        demand.filter(F.col("days_ahead") >= 0)
        .join(trends, "category_id", "left")
        .join(weekday_levels.drop("day").distinct(), "weekday", "left")
        .select(
            "category_id",
            F.col("day").alias("forecast_day"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
            F.col("units").alias("actual_units"),
        )
    )


def daily_units(book: OrderBook, period: Period) -> DataFrame:
    """Sum positive online order quantities per category and ``day``, filling missing days with 0."""
    categories = book.products.join(book.subcategories, "subcategory_id").select(
        "product_id", "category_id"
    )
    daily_sales = (
        book.lines.filter(F.col("order_qty") > 0)
        .join(
            book.orders.filter(F.col("online_flag") & period.holds("order_date")),
            "order_id",
        )
        .transform(salted_join, categories, "product_id", book.hot_products)
        .groupBy("category_id", day_of("order_date").alias("day"))
        .agg(F.sum("order_qty").alias("units"))
    )
    date_range = F.sequence(
        F.lit(period.start.date()), F.date_sub(F.lit(period.end.date()), 1)
    )
    calendar = (
        book.subcategories.select("category_id")
        .distinct()
        .withColumn("day", F.explode(date_range))
    )
    return calendar.join(daily_sales, ["category_id", "day"], "left").fillna(0, "units")


def _fit_trend_lines(daily_demand: DataFrame) -> DataFrame:
    """Fit each category's ``intercept`` and ``slope`` by weighted least squares on weekday-adjusted units."""
    x = F.col("days_ahead").cast("double")
    y = F.col("units") / F.col("weekday_level")
    weight = F.pow(1 - x / _AGE_SCALE_DAYS, -2)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    raw_slope = F.try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    slope = F.coalesce(F.when(F.count("*") > 1, raw_slope), F.lit(0.0))
    return daily_demand.groupBy("category_id").agg(
        (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
        slope.alias("slope"),
    )


def _non_peak_days(history: DataFrame) -> DataFrame:
    """Return the non-peak days since the first sale, each with the mean non-peak units for its weekday."""
    weekday_window = Window.partitionBy("weekday")
    rolling_window = weekday_window.orderBy("day").rowsBetween(
        -_NEARBY_WEEKS, _NEARBY_WEEKS
    )
    return (
        history.filter(
            F.col("day")
            >= history.filter(F.col("units") > 0).agg(F.min("day")).scalar()
        )
        .groupBy("day", "weekday")
        .agg(F.sum("units").alias("units"))
        .withColumn("usual", F.percentile("units", 0.5).over(rolling_window))
        .filter(
            (F.col("units") <= _PEAK_FACTOR * F.col("usual")) | (F.col("usual") == 0)
        )
        .select(
            "day", "weekday", F.avg("units").over(weekday_window).alias("weekday_level")
        )
    )
