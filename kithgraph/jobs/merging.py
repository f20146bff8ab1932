"""Last-write-wins upserts from a change log into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from kithgraph.operators.frames import union_all
from kithgraph.operators.ranking import top_per_group
from kithgraph.sources.scratch import materialize_with_stats
from kithgraph.sources.sizes import input_bytes, is_large
from kithgraph.sources.store import Table, TableStore


def upsert_newer(
    store: TableStore, table: Table, records: DataFrame, version_cols: list[str]
) -> DataFrame:
    """Upsert each key's latest record if newer than the stored row, and return the upserted rows.

    Records are ordered by ``version_cols``, which are null in rows that have never been updated.
    The merge is idempotent and independent of batch order.

    Stored versions are normally looked up by key. For a large batch at least the size of the table,
    it is cheaper to rank them together with the incoming records in a single shuffle.
    """
    keys = list(table.keys)
    newest_first = [desc(name) for name in version_cols]
    if is_large(records) and input_bytes(records) >= store.size(table):
        versioned_rows = store.read(table).filter(f"{version_cols[-1]} IS NOT NULL")
        candidates = union_all(
            [
                records,
                versioned_rows.selectExpr(*keys, *version_cols, "true AS is_held"),
            ]
        )
        latest_per_key = top_per_group(
            candidates, keys, [*newest_first, desc("is_held")], 1
        )
        return store.upsert(table, latest_per_key.filter("is_held IS NULL"))
    latest = materialize_with_stats(top_per_group(records, keys, newest_first, 1))
    stored = store.read(table, only=latest.lookup.select(keys)).filter(
        f"{version_cols[-1]} IS NOT NULL"
    )
    stored_versions = stored.select(*keys, struct(*version_cols).alias("held"))
    is_newer = col("held").isNull() | (struct(*version_cols) > col("held"))
    return store.upsert(
        table, latest.rows.join(stored_versions, keys, "left").filter(is_newer)
    )
