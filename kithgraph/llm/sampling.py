"""Bounded training samples. Sampling is hash-based, so a retried task selects the same rows."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, struct, xxhash64

MAX_LABELS = 1000
SAMPLE_HASH_RANGE = 1 << 53


def sample_per_label(df: DataFrame, key_col: str, max_per_label: int) -> DataFrame:
    """Downsample each ``label`` by key to about ``max_per_label`` rows, keeping rare labels in full.

    Adds a ``weight`` column with the inverse sampling rate. Rows with a null label are dropped.
    """
    labelled = df.filter("label IS NOT NULL")
    counts = labelled.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} different labels")
    weights = [(label, max(1.0, count / max_per_label)) for label, count in counts]
    weight_map = create_map(*(lit(value) for pair in weights for value in pair))
    weighted = labelled.withColumn(
        "weight", weight_map[col("label")] if counts else lit(1.0)
    )
    return weighted.filter(
        pmod(xxhash64(key_col), lit(SAMPLE_HASH_RANGE)) * col("weight")
        < SAMPLE_HASH_RANGE
    )


def collect_deterministic_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows with the lowest hashes, in an order that does not depend on partitioning."""
    hashed = df.select(xxhash64(*df.columns).alias("hash"), struct("*").alias("row"))
    return hashed.orderBy("hash").limit(max_rows).select("row.*").toArrow()
