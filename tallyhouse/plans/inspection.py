"""Inspect a physical plan for file scans, shuffles and Python execution."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FileScan:
    """The projected columns, pushed filters and partition filters of a file scan."""

    columns: tuple[str, ...]
    pushed_filters: str
    partition_filters: str


@dataclass(frozen=True)
class PlanSummary:
    """The file scans and operator counts of a physical plan."""

    scans: tuple[FileScan, ...]
    operators: Counter[str]
    unpartitioned_windows: int

    @property
    def shuffles(self) -> int:
        return self.operators["Exchange"]

    @property
    def hazards(self) -> list[str]:
        """Scalability risks: cross/nested loop joins, unpartitioned windows, Python operators."""
        keywords = (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "Python",
            "Pandas",
            "Arrow",
        )
        risky_operators = [
            name
            for name in self.operators
            if any(keyword in name for keyword in keywords)
        ]
        return (
            risky_operators + ["Window without partitions"] * self.unpartitioned_windows
        )

    def __str__(self) -> str:
        lines = [
            f"scan {', '.join(s.columns)}; pushed {s.pushed_filters}"
            for s in self.scans
        ]
        lines.append(f"shuffles: {self.shuffles}")
        lines.append(f"hazards: {', '.join(self.hazards) or 'none'}")
        return "\n".join(lines)


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the initial physical plan of ``df``, before adaptive query execution."""
    nodes = list(_walk_plan(df._jdf.queryExecution().executedPlan()))
    names = [node.nodeName().strip() for node in nodes]
    scans = [
        FileScan(
            columns=tuple(node.requiredSchema().fieldNames()),
            pushed_filters=node.metadata().apply("PushedFilters"),
            partition_filters=node.metadata().apply("PartitionFilters"),
        )
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    windows = [node for node, name in zip(nodes, names) if name == "Window"]
    unpartitioned_count = sum(window.partitionSpec().isEmpty() for window in windows)
    return PlanSummary(tuple(scans), Counter(names), unpartitioned_count)


def _walk_plan(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    yield node
    for subplans in (node.children(), node.subqueries()):
        for index in range(subplans.size()):
            yield from _walk_plan(subplans.apply(index))
