"""Predict flight departure delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, pmod, substring

from tallyhouse.flights.reports import LEAP_YEAR
from tallyhouse.functions import floor_to, parse_yearless_time, to_int
from tallyhouse.operators.regression import fit_linear_model

# Delays build up from the first departures of the morning until well after midnight.
_DAY_START_HOUR = 5
_HAUL_MILES = 1000
# Coarser time buckets pool sparse hours with adjacent ones.
_FEATURES = ["origin", "haul", "hour", "four_hours", "half_day"]
_SHRINKAGE = 8.0


def score_late_flights(
    flights: DataFrame, delay_threshold: int = 60, from_month: int = 10
) -> DataFrame:
    """Predict the ``probability`` that a flight's delay exceeds ``delay_threshold`` minutes.

    Trains a logistic regression on origin, time of day and distance for the months before
    ``from_month``, then scores flights from that month onward.
    """
    month = F.month(parse_yearless_time("flight_date", LEAP_YEAR))
    hour = pmod(to_int(substring("flight_date", 5, 2)) - _DAY_START_HOUR, 24)
    features_df = flights.filter(col("delay").isNotNull()).withColumns(
        {
            "late": col("delay") > delay_threshold,
            "hour": hour,
            "four_hours": floor_to(hour, 4),
            "half_day": floor_to(hour, 12),
            "haul": floor_to(col("distance").cast("bigint"), _HAUL_MILES),
        }
    )
    train_df = (
        features_df.filter(month < from_month)
        .groupBy(*_FEATURES)
        .agg(avg(col("late").cast("int")).alias("label"), count("*").alias("weight"))
    )
    model = fit_linear_model(train_df, _FEATURES, shrinkage=_SHRINKAGE, logistic=True)
    scored_df = model.with_score(features_df.filter(month >= from_month), "log_odds")
    probability = (1 / (1 + exp(-col("log_odds")))).alias("probability")
    return scored_df.select("flight_date", "origin", "destination", "late", probability)
