"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Aggregating this union can replace an outer join, and pre-aggregates hot keys before the shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(key: str, dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum every non-key column by ``key`` across ``dfs``, defaulting to 0 when there are no values."""
    combined_df = union_all(dfs)
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns
        if name != key
    ]
    return combined_df.groupBy(key).agg(*sums)


def explode_computed(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an expensive computed array, which must not contain nulls, into ``output_col``.

    With a plain ``explode``, Spark infers two filters and recomputes the array for each.
    """
    return df.withColumn(output_col, explode_outer(array_col)).filter(
        f"{output_col} IS NOT NULL"
    )


def create_literal_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a DataFrame of literal ``columns``: one row, or several if a column explodes an array."""
    return spark.range(1, numPartitions=1).select(
        *(c.alias(name) for name, c in columns.items())
    )
