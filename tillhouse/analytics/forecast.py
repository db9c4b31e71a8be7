"""Twelve-month revenue forecast per store, using a linear trend and additive monthly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.functions.dates import month_number, year_month
from tillhouse.functions.measures import money_sum, total
from tillhouse.operators.frames import alias_columns

_MONTHS_PER_YEAR = 12


def forecast_store_revenue(sales_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each store's trend and forecast for the twelve months after the latest sale across all stores.

    All stores are fitted over the same date range, with months without sales treated as 0. Those months
    contribute nothing to the regression sums, so no gap filling is needed.
    """
    monthly_revenue_df = scratch.table(
        sales_df.dropna(subset=["store_id", "sale_date"])
        .groupBy("store_id", month_number("sale_date").alias("month"))
        .agg(money_sum("total_price").alias("revenue"))
    )
    first_month, last_month = (
        bound or 0
        for bound in monthly_revenue_df.agg(F.min("month"), F.max("month")).first()
    )
    num_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    month_sum_of_squares = num_months * (num_months**2 - 1) / 12

    mean_revenue = total("revenue").cast("double") / num_months
    cross_product_sum = (
        total(
            F.col("revenue") * (2 * F.col("month") - (first_month + last_month))
        ).cast("double")
        / 2
    )
    slope = (
        cross_product_sum / month_sum_of_squares if month_sum_of_squares else F.lit(0.0)
    )

    def predict_trend(month: float) -> Column:
        return mean_revenue + slope * (month - mean_month)

    def forecast_month(month: int) -> Column:
        seasonal_months = range(
            month - _MONTHS_PER_YEAR, first_month - 1, -_MONTHS_PER_YEAR
        )
        seasonal_effect = F.lit(0.0)
        if seasonal_months:
            seasonal_revenue = total(
                F.when(
                    F.col("month") % _MONTHS_PER_YEAR == month % _MONTHS_PER_YEAR,
                    F.col("revenue"),
                )
            ).cast("double")
            seasonal_effect = seasonal_revenue / len(seasonal_months) - predict_trend(
                (seasonal_months[0] + seasonal_months[-1]) / 2
            )
        trend = predict_trend(month)
        return F.struct(
            *alias_columns(
                year_month=year_month(F.lit(month)),
                trend=trend,
                forecast_revenue=trend + seasonal_effect,
            )
        )

    forecasts = F.array(
        *map(forecast_month, range(last_month + 1, last_month + 1 + _MONTHS_PER_YEAR))
    )
    return (
        monthly_revenue_df.groupBy("store_id")
        .agg(forecasts.alias("ahead"))
        .select("store_id", F.inline("ahead"))
    )
