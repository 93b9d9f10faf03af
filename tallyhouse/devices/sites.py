"""K-means clustering of climate readings to identify site types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from tallyhouse.operators.aggregates import count_row_occurrences
from tallyhouse.operators.clustering import k_means
from tallyhouse.workspace import checkpoint

CLIMATE_COLUMNS = ["temp", "humidity", "c02_level"]


def cluster_sensor_readings(readings: DataFrame, k: int = 4) -> DataFrame:
    """Return each distinct (temperature, humidity, CO2) with its reading count and ``cluster``.

    Features are standardized to zero mean and unit variance so all three are weighted equally.
    """
    non_null_df = readings.select(CLIMATE_COLUMNS).dropna()
    column_stats = non_null_df.agg(
        *(struct(avg(c), stddev_pop(c)) for c in CLIMATE_COLUMNS)
    ).first()
    features = {
        f"scaled_{column}": (col(column) - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(CLIMATE_COLUMNS, column_stats)
    }
    points_df = checkpoint(
        count_row_occurrences(non_null_df, "readings").withColumns(features)
    )
    return k_means(points_df, list(features), "readings", k).drop(*features)
