"""Counts taken while rows pass through a job, instead of in a pass of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observed(rows: DataFrame, seen: Observation | None, /, **counts: Column) -> DataFrame:
    """Let `seen` collect aggregates of these rows when the job runs; without `seen`, the rows as they are.

    Place it where the plan uses the rows once. `seen.get` has the values after the first write or other action.
    """
    return rows.observe(seen, *[count.alias(name) for name, count in counts.items()]) if seen else rows
