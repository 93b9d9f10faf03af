"""Forecast call volumes and predict response times. Both models train only on earlier years."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    posexplode,
    zeroifnull,
)

from tallyhouse.fire.calendar import REPORT_YEAR, call_year, count_calls_per_day
from tallyhouse.functions import finite
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.regression import fit_linear_model
from tallyhouse.workspace import checkpoint

_DISPATCH_FEATURES = [
    "call_type",
    "neighborhood",
    "original_priority",
    "unit_type",
    "unit_sequence_in_call_dispatch",
]
# Regularization strength: a feature value with about this many rows has its coefficient halved.
_SHRINKAGE = 5.0
# Log-scale standard deviations of yearly trend, trend curvature, seasonality and monthly noise.
_YEARLY_TREND = 0.1
_YEARLY_BEND = 0.002
_SEASON = 0.1
_MONTHLY_NOISE = 0.02


def forecast_calls(calls: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the monthly ``forecast`` and actual ``calls`` in ``year`` per known neighborhood.

    Monthly counts per neighborhood are too noisy to model. Trend and seasonality are fitted to
    citywide totals, and the forecast is allocated by each neighborhood's historical share of calls.
    """
    month = col("month")
    daily_counts = count_calls_per_day(
        calls.dropna(subset="neighborhood"), "neighborhood"
    )
    # Month 0 is January of the forecast year, so historical months have negative offsets.
    daily_counts = daily_counts.withColumn(
        "month", (F.year("call_day") - year) * 12 + F.month("call_day") - 1
    )
    monthly_counts = checkpoint(
        sum_by(daily_counts, ["neighborhood", "month"], "calls", "calls")
    )

    history = monthly_counts.filter(month < 0)
    city_totals = dict(sum_by(history, ["month"], "calls").collect())
    forecasts = (
        history.groupBy("neighborhood")
        .agg((F.sum("calls") / max(1, sum(city_totals.values()))).alias("part"))
        .select(
            "*",
            posexplode(lit(_forecast_monthly_totals(city_totals))).alias(
                "month", "city_forecast"
            ),
        )
    )
    return forecasts.join(monthly_counts, ["neighborhood", "month"], "left").select(
        "neighborhood",
        (month + 1).alias("call_month"),
        zeroifnull("calls").alias("calls"),
        (col("part") * col("city_forecast")).alias("forecast"),
    )


def _forecast_monthly_totals(history: Mapping[int, int]) -> list[float]:
    """Forecast totals for months 0 to 11 from all earlier months that have calls.

    The log of a monthly total is modeled as intercept + trend + calendar month effect. Trend and
    seasonality have zero-mean priors, so a short or sparse history gives a nearly flat forecast.
    Older months are down-weighted so that an outlier date far in the past cannot skew the fit.
    """
    if not history:
        return [0.0] * 12

    def build_design_matrix(months: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(months)), months / 12, np.eye(12)[months % 12]]
        )

    months, totals = np.array(sorted(history.items())).T
    age_years = (months[-1] - months) / 12
    weighted_design_t = build_design_matrix(months).T / (
        1 / totals + _MONTHLY_NOISE**2 + (_YEARLY_BEND * age_years**2) ** 2
    )
    prior_precision = np.diag([0, _YEARLY_TREND**-2, *[_SEASON**-2] * 12])
    coefficients = np.linalg.solve(
        weighted_design_t @ build_design_matrix(months) + prior_precision,
        weighted_design_t @ np.log(totals),
    )
    # If the history ends early, do not extrapolate the trend across the missing years.
    forecast_months = np.arange(12) + (months[-1] // 12 + 1) * 12
    return np.exp(build_design_matrix(forecast_months) @ coefficients).tolist()


def predict_delays(calls: DataFrame, from_year: int = REPORT_YEAR) -> DataFrame:
    """Return ``predicted_delay`` per dispatch from ``from_year`` on, using dispatch-time features.

    Delays are skewed and feature effects are multiplicative, so the model is linear in log delay.
    This targets the median, which keeps the absolute error low.
    """
    valid_calls = calls.filter(finite("delay") >= 0)
    training_data = (
        valid_calls.filter(call_year() < from_year)
        .groupBy(*_DISPATCH_FEATURES)
        .agg(avg(log1p("delay")).alias("label"), count("*").alias("weight"))
    )
    model = fit_linear_model(training_data, _DISPATCH_FEATURES, shrinkage=_SHRINKAGE)
    scored_calls = model.with_score(valid_calls.filter(call_year() >= from_year))
    predicted_delay = greatest(expm1("score"), lit(0.0)).alias("predicted_delay")
    return scored_calls.select("row_id", "delay", predicted_delay)
