"""Forecast daily spend per food type and backtest the forecast against actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    date_from_unix_date,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.amounts import total_spend
from tillroll.functions.columns import sum_or_zero
from tillroll.functions.dates import truncate_to_day
from tillroll.functions.text import all_not_null
from tillroll.operators.classify import with_food_type
from tillroll.sources.scratch import store
from tillroll.sources.tables import read_tables

# Exponential decay factors: the weight of each week relative to the following week. The spend
# level shifts within a month or two, while day-of-week seasonality is stable for a year.
LEVEL_DECAY = 0.85
SEASONALITY_DECAY = 0.98


def forecast_daily_spend(
    daily_spend: DataFrame, start_date: Column, n_days: int
) -> DataFrame:
    """``(food_type, purchase_day, forecast)`` from ``first_day`` on, from earlier days alone.

    The forecast is a recent level of weekly spend times the share of a week's spend that falls on
    that weekday. Both are exponentially weighted means, in which days without rows count as zero.
    """
    days_back = date_diff(start_date, "purchase_day")
    history = daily_spend.where(days_back > 0).select(
        "food_type",
        greatest("spend", lit(0.0)).alias("spend"),
        floor((days_back - 1) / 7).alias("weeks_back"),
        F.weekday("purchase_day").alias("weekday"),
    )

    def apply_decay(decay: float) -> Column:
        return col("spend") * F.pow(lit(decay), "weeks_back")

    total_weight = (1 - F.pow(lit(LEVEL_DECAY), F.max("weeks_back") + 1)) / (
        1 - LEVEL_DECAY
    )
    weekday_totals = (
        sum_or_zero(when(col("weekday") == weekday, apply_decay(SEASONALITY_DECAY)))
        for weekday in range(7)
    )
    models = history.groupBy("food_type").agg(
        (F.sum(apply_decay(LEVEL_DECAY)) / total_weight).alias("weekly_level"),
        array(*weekday_totals).alias("shape"),
        F.sum(apply_decay(SEASONALITY_DECAY)).alias("shape_total"),
    )
    horizon = explode(sequence(start_date, date_add(start_date, n_days - 1)))
    weekday_share = try_divide(get("shape", F.weekday("purchase_day")), "shape_total")
    forecast = coalesce(col("weekly_level") * weekday_share, lit(0.0)).alias("forecast")
    return models.withColumn("purchase_day", horizon).select(
        "food_type", "purchase_day", forecast
    )


def backtest_spend(
    purchases: DataFrame, keywords: DataFrame, n_days: int = 28
) -> DataFrame:
    """Return actual and forecast spend for a holdout period of the last ``n_days``."""
    day = truncate_to_day("purchased_at").alias("purchase_day")
    line_items = purchases.where(all_not_null("purchased_at")).select(
        day, "ds_item", "vl_total"
    )
    daily = store(
        with_food_type(line_items, keywords)
        .groupBy("food_type", "purchase_day")
        .agg(total_spend("vl_total").alias("spend")),
        last_day=F.max(unix_date("purchase_day")),
    )
    start_date = date_from_unix_date(
        lit(daily.metrics["last_day"]).cast("int") - n_days + 1
    )
    forecasts = forecast_daily_spend(daily.frame, start_date, n_days)
    backtest = forecasts.join(daily.frame, ["food_type", "purchase_day"], "left")
    return backtest.fillna({"spend": 0.0}).select(
        "food_type", "purchase_day", "spend", "forecast"
    )


def category_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily spend per food type for the last four weeks."""
    return backtest_spend(*read_tables(spark, data_dir, "purchases", "food_keywords"))
