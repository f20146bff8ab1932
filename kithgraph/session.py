"""Recommended Spark session configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat the same stages, so compile their generated code once and reuse it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let AQE avoid sorting with a shuffled hash join when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def session_builder(app_name: str = "kithgraph") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
