"""Test helpers for collecting results and computing expected values in pure Python."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kithgraph import FriendGraph
from kithgraph.sources import scratch
from kithgraph.sources.tables import SCHEMAS

AdjacencyLists = dict[int, set[int]]

# Planning dominates the runtime of queries on tiny tables, so run several concurrently.
CONCURRENT_QUERIES = 6


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls last."""
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in a text output directory, in filename order."""
    content = b"".join(part.read_bytes() for part in sorted(output_dir.glob("part-*")))
    return content.decode().split("\n")[:-1]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def _strip_time_zones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, time zones and float rounding."""
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert actual.schema == expected.schema
    actual_rows, expected_rows = (
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if pa.float64() in actual.schema.types:
        expected_rows = [
            tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in expected_rows
        ]
    assert actual_rows == expected_rows


@contextmanager
def started(
    cases: Iterable[Hashable], run: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``run`` for each distinct case up front, so each test awaits only its own future."""
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        try:
            yield {case: pool.submit(run, case) for case in dict.fromkeys(cases)}
        finally:
            pool.shutdown(cancel_futures=True)


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values for the module's selected tests using the requesting fixture."""
    return [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]


def create_large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def capture_scratch_tables(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that records every DataFrame subsequently written to scratch space."""
    written_dfs, original_write = [], scratch._write

    def record_write(df: DataFrame, *args) -> DataFrame:
        written_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write", record_write)
    return written_dfs


def create_graph(spark: SparkSession, adjacency: AdjacencyLists) -> FriendGraph:
    """Create a graph from in-memory adjacency lists."""
    rows = [(user, list(friends)) for user, friends in adjacency.items()]
    return FriendGraph(create_df(spark, rows, SCHEMAS["friend_lists"]))


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so jobs can read it without a Python worker."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def build_symmetric_lists(edges: Iterable[tuple[int, int]]) -> AdjacencyLists:
    """Build adjacency lists containing each edge in both directions."""
    adjacency: AdjacencyLists = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_lists(data_dir: str) -> AdjacencyLists:
    """Read and merge each user's friend lists, dropping null entries and empty lists."""
    adjacency: AdjacencyLists = defaultdict(set)
    for row in read_rows(data_dir, "friend_lists"):
        adjacency[row["user_id"]] |= set(row["friends"] or []) - {None}
    return {user: neighbours for user, neighbours in adjacency.items() if neighbours}


def get_reciprocal_friends(adjacency: AdjacencyLists) -> AdjacencyLists:
    """Return each user's reciprocal friends, omitting self-loops and users with no friends."""
    edges = (
        (user, neighbour)
        for user, neighbours in adjacency.items()
        for neighbour in neighbours
    )
    return build_symmetric_lists(
        (u, v) for u, v in edges if u != v and u in adjacency.get(v, ())
    )


def bfs_distances(source: int, friends: AdjacencyLists) -> dict[int, int]:
    """Return the hop count from ``source`` to every reachable user, nearest first."""
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in friends[user]:
            if friend not in distances:
                distances[friend] = distances[user] + 1
                queue.append(friend)
    return distances
