"""Tests for the command-line interface."""

import pytest
from pyspark.errors import PySparkException

from kithgraph.cli import main
from kithgraph.jobs.lists import ENTRIES, MUTUAL_COUNTS
from kithgraph.jobs.profiles import PROFILES
from kithgraph.sources.store import TableStore
from kithgraph.streaming.ingest import FRIENDSHIPS, RESIDENTS
from tests.support import read_output_lines, collect_sorted_rows

# Three synthetic users who are all friends; only the third has a profile.
ADJACENCY_TEXT = "1\t2,3\n2\t1,3\n3\t1,2\n"
PROFILE_TEXT = "3,Cy,Cole,3 Ash St,Dayton,Ohio,45402,US,cy,3/1/2000\n"


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    (tmp_path / "lists.txt").write_text(ADJACENCY_TEXT)
    (tmp_path / "people.txt").write_text(PROFILE_TEXT)
    (tmp_path / "data").symlink_to(odd_dir)
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "mutual-friends @lists.txt @out --pair 2 1 --pair 1 3",
            ["1,2\t3,", "1,3\t2,"],
        ),
        ("top-pairs @lists.txt @out @counts --top 1", ["1,2\t1"]),
        ("mutual-friend-profiles @lists.txt @out @people.txt 2 1", ["1,2\t[Cy:Ohio]"]),
        (
            "youngest-friends @lists.txt @people.txt @ages @out --as-of 2020-01-01 --top 1",
            ["1\tnull,19"],
        ),
        ("sort-keyed @lists.txt @out --single-file", ADJACENCY_TEXT.splitlines()),
    ],
)
def test_text_commands(run, tmp_path, line, expected):
    assert run(line) == 0
    assert read_output_lines(tmp_path / "out") == expected


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("load-adjacency @lists.txt @out --strict", 3),
        ("load-profiles @people.txt @out", 1),
        ("audit-lines @people.txt @lists.txt @out", 4),
        ("query graph_integrity_audit @data @out", 9),
    ],
)
def test_table_commands(spark, run, tmp_path, line, rows):
    assert run(line) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("merge-events @data @kept", ENTRIES),
        ("merge-profiles @data @kept", PROFILES),
        ("refresh-counts @data @kept", MUTUAL_COUNTS),
        ("stream profiles @data @kept", RESIDENTS),
    ],
)
def test_table_store_commands_write_exportable_tables(
    spark, run, tmp_path, line, table
):
    assert run(line) == 0
    stored_rows = collect_sorted_rows(TableStore(spark, f"{tmp_path}/kept").read(table))
    assert len(stored_rows) > 0
    assert run("export-table @kept nonsense @out") == 1
    assert run(f"export-table @kept {table.name} @out") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == stored_rows


@pytest.mark.parametrize(
    "line",
    [
        "",
        "top-pairs @lists.txt @out",
        "mutual-friends @lists.txt @out @extra",
        "mutual-friend-profiles @lists.txt @out @people.txt 1 two",
        "mutual-friend-profiles @lists.txt @out @people.txt 1 9223372036854775808",
        "all-reports @lists.txt @people.txt @out 1 2 --as-of 1/1/2020",
    ],
)
def test_usage_errors_exit_with_status_2(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("mutual-friends @missing.txt @out", "does not exist"),
        ("all-reports @lists.txt @missing.txt @out 1 2", "does not exist"),
        ("mutual-friends @lists.txt @people.txt", "exists already"),
        ("query nonsense @data @out", "no query named"),
    ],
)
def test_invalid_paths_and_names_exit_with_status_1(
    run, tmp_path, capsys, line, complaint
):
    assert run(line) == 1
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "line",
    [
        "mutual-friends @lists.txt @out",
        "top-pairs @lists.txt @out @counts",
        "mutual-friend-profiles @lists.txt @out @people.txt 1 2",
        "youngest-friends @lists.txt @people.txt @ages @out",
        "all-reports @lists.txt @people.txt @out 1 2",
    ],
)
def test_strict_mode_fails_on_malformed_id(run, tmp_path, line):
    (tmp_path / "lists.txt").write_text(f"{ADJACENCY_TEXT}1\t4,x\n")
    with pytest.raises(PySparkException, match="bad id"):
        run(f"{line} --strict")


@pytest.mark.parametrize(("option", "age"), [("", 0), ("--skip-unreadable-ages", 19)])
def test_unparseable_birth_date_defaults_to_age_0_unless_skipped(
    run, tmp_path, option, age
):
    (tmp_path / "people.txt").write_text(
        f"{PROFILE_TEXT}2,Bo,Bell,2 Elm St,Reno,Ohio,1,US,bo,unknown"
    )
    run(
        f"youngest-friends @lists.txt @people.txt @ages @out --as-of 2020-01-01 {option}"
    )
    assert read_output_lines(tmp_path / "out")[0] == f"1\tnull,{age}"


def test_streams_friendships_from_text_file(spark, run, tmp_path):
    assert run("stream friendships @data @kept --follow @lists.txt") == 0
    assert run("compact-table @kept friendships") == 0
    friendships_df = TableStore(spark, f"{tmp_path}/kept").read(FRIENDSHIPS)
    assert collect_sorted_rows(friendships_df) == [
        (1, 2, None),
        (1, 3, None),
        (2, 3, None),
    ]


def test_queries_command_prints_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "People you may know" in capsys.readouterr().out
