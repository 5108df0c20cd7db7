"""Unions of DataFrames with different schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union combines the inputs in one shuffle. Unlike a join, it uses map-side partial
    aggregation, so hot keys do not cause skew.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
