"""Star schema for calls: a narrow fact table with place, unit and call kind dimensions."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.files import write_parquet
from tallyhouse.workspace import run_concurrently

DIMENSIONS = {
    "place": ["address", "city", "zipcode", "neighborhood", "location"],
    "unit": ["unit_id", "unit_type"],
    "kind": ["call_type", "call_type_group"],
}


@dataclass(frozen=True)
class CallStarSchema:
    """The persisted fact and dimension tables. Dimension rows hold a fact count in ``facts``."""

    facts: DataFrame
    dimensions: dict[str, DataFrame]

    def rebuilt(self) -> DataFrame:
        """Join the fact table to its dimensions to reconstruct the original calls."""
        denormalized = self.facts
        for name, dimension in self.dimensions.items():
            denormalized = join_lookup(
                denormalized, dimension, [f"{name}_key"], weight="facts"
            ).drop("facts")
        return denormalized


def build_star_schema(calls: DataFrame, output_dir: str) -> CallStarSchema:
    """Overwrite the ``place``, ``unit``, ``kind`` and ``facts`` tables under ``output_dir``.

    Nulls are treated as regular dimension values. Surrogate keys are unique but may differ between
    runs, so the fact table looks them up in the persisted dimensions.
    """

    def write_dimension(name: str) -> DataFrame:
        members = count_by(calls, *DIMENSIONS[name], name="facts")
        dimension = members.select(
            monotonically_increasing_id().alias(f"{name}_key"), "*"
        )
        return write_parquet(dimension, f"{output_dir}/{name}")

    dimension_dfs = run_concurrently(
        calls.sparkSession, *(partial(write_dimension, n) for n in DIMENSIONS)
    )
    dimensions = dict(zip(DIMENSIONS, dimension_dfs))
    facts = calls
    for name, columns in DIMENSIONS.items():
        facts = join_lookup(facts, dimensions[name], columns, weight="facts")
        facts = facts.drop(*columns, "facts")
    return CallStarSchema(write_parquet(facts, f"{output_dir}/facts"), dimensions)
