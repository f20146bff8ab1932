"""Tests for id and date parsing, line reading, and the text loading jobs."""

import gzip
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from kithgraph.functions.ids import parse_id, parse_id_list
from kithgraph.jobs import loading
from kithgraph.operators.profiles import ages, with_birth_dates
from kithgraph.sources.text import read_numbered_lines
from tests.network import write_table
from tests.support import create_df, read_output_lines, collect_sorted_rows

ID_PARSING_CASES = {
    "7": 7,
    " +007 ": 7,
    "-1": -1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "0" * 30 + "5": 5,
    **dict.fromkeys(
        ["", " ", "-", "+ 1", "1 2", "1.", "12.5", "1e3", "7L", "0x1", "٣", "７"]
    ),
    **dict.fromkeys(
        ["9223372036854775808", "\x0b1", "1\x00", "1\x7f", "1 ", "1\u0085"]
    ),
}

BIRTH_DATE_CASES = {
    "1/5/1990": ("1990-01-05", 30),
    " 01/05/1980 at noon": ("1980-01-05", 40),
    "2/30/2000": ("2000-03-01", 19),
    "13/1/1990": ("1991-01-01", 29),
    "1/5/96": ("0096-01-05", 1925),
    "0/0/0": ("-0001-11-30", 2021),
    "6/1/2020": ("2020-06-01", 0),
    "2/4/2021": ("2021-02-04", -1),
    **dict.fromkeys(
        ["1/5/19900", "1990-01-05", "-1/5/1990", "unknown", "", None], (None, 0)
    ),
}


def make_profile_line(user_id, first_name):
    """Return a well-formed profile line with synthetic data."""
    return f"{user_id},{first_name},Ames,1 Oak St,Reno,Ohio,02108,US,ann,1/5/1990"


def test_id_parsing_accepts_only_decimal_integers(spark):
    text_df = create_df(spark, [(text,) for text in ID_PARSING_CASES], "text string")
    assert (
        dict(text_df.select("text", parse_id(col("text"))).collect())
        == ID_PARSING_CASES
    )
    assert spark.range(1).select(
        parse_id_list(lit(",".join(ID_PARSING_CASES)))
    ).first()[0] == [*ID_PARSING_CASES.values()]


def test_birth_dates_roll_over_and_ages_use_365_day_years(spark):
    profiles_df = create_df(
        spark, list(enumerate(BIRTH_DATE_CASES)), "user_id long, dob string"
    )
    ages_df = with_birth_dates(profiles_df).join(
        ages(profiles_df, date(2020, 1, 1)), "user_id"
    )
    rows = ages_df.selectExpr("dob", "string(birth_date)", "age").collect()
    assert {dob: (birth_date, age) for dob, birth_date, age in rows} == BIRTH_DATE_CASES


def test_load_adjacency_merges_lists_across_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"1\t10,2,2\r\ny\t1\r\n3\tx\r\n4\t\r\n")
    (tmp_path / "in" / "b.txt.gz").write_bytes(gzip.compress(b"01\t3,1,\n2\t1"))
    loading.load_adjacency(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.dtypes == [("user_id", "bigint"), ("friends", "array<bigint>")]
    assert collect_sorted_rows(output_df) == [(1, [1, 2, 3, 10]), (2, [1]), (3, [])]


@pytest.mark.parametrize("line", ["1\t2,x", "y\t1", "1\t99999999999999999999"])
def test_strict_loading_fails_on_invalid_id(spark, tmp_path, line):
    (tmp_path / "in.txt").write_text(f"5\t6\n{line}\n")
    with pytest.raises(PySparkException, match="bad id"):
        loading.load_adjacency(
            spark, f"{tmp_path}/in.txt", f"{tmp_path}/out", strict=True
        )


def test_strict_loading_tolerates_empty_tokens_and_empty_lists(spark, tmp_path):
    (tmp_path / "in.txt").write_text("5\t6,,7,\n8\t\n\n")
    loaded_df = loading.load_adjacency(
        spark, f"{tmp_path}/in.txt", f"{tmp_path}/out", strict=True
    )
    assert collect_sorted_rows(loaded_df) == [(5, [6, 7])]


def test_long_list_round_trips_through_split_export(cramped, tmp_path):
    lists = create_df(
        cramped, [(0, list(range(200)))], "user_id long, friends array<long>"
    )
    loading.export_adjacency(lists, f"{tmp_path}/whole")
    assert len(read_output_lines(tmp_path / "whole")) == 1
    loading.export_adjacency(lists, f"{tmp_path}/text", split_long_lists=True)
    assert max(line.count(",") for line in read_output_lines(tmp_path / "text")) < 20
    loaded_df = loading.load_adjacency(cramped, f"{tmp_path}/text", f"{tmp_path}/out")
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(lists)


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    # Make the second file larger, since Spark prefers to read larger files first.
    lines = [make_profile_line(i % 3, f"Name{i}") for i in range(60)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("\n".join(lines[:20]))
    (tmp_path / "in" / "b.txt").write_text("\n".join([*lines[20:], "2,Cut,Off"]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 0)

    numbered_lines = collect_sorted_rows(
        read_numbered_lines(session, f"{tmp_path}/in").drop("file_name")
    )
    assert numbered_lines == list(enumerate([*lines, "2,Cut,Off"], 1))
    loaded_df = loading.load_profiles(session, f"{tmp_path}/in", f"{tmp_path}/out")
    latest_profiles = collect_sorted_rows(loaded_df.select("user_id", "first_name"))
    assert latest_profiles == [(0, "Name57"), (1, "Name58"), (2, "Name59")]


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    old_line = make_profile_line(" 01", "Old")
    new_line = make_profile_line(1, "New")
    (tmp_path / "lists.txt").write_text("1\t2,\n \t\n3\t\n4\t5\t6\nx\t1\n7\t8,y\n")
    (tmp_path / "people.txt").write_text(f"{old_line}\n{new_line}\n1,Cut\n")
    inputs = f"{tmp_path}/lists.txt", f"{tmp_path}/people.txt"
    loading.quarantine_faulty_lines(spark, *inputs, f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("adjacency", 2, "lists.txt", "blank", " \t"),
        ("adjacency", 3, "lists.txt", "no_friends", "3\t"),
        ("adjacency", 4, "lists.txt", "field_count", "4\t5\t6"),
        ("adjacency", 5, "lists.txt", "bad_id", "x\t1"),
        ("adjacency", 6, "lists.txt", "bad_friend", "7\t8,y"),
        ("profile", 1, "people.txt", "superseded", old_line),
        ("profile", 3, "people.txt", "field_count", "1,Cut"),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_sort_keyed_text_uses_byte_order(spark, tmp_path, single_file):
    (tmp_path / "in.txt").write_bytes('99\ta\tb\né\t"q"\n100\n\nZ\t \n'.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    loading.sort_keyed_text(
        session, f"{tmp_path}/in.txt", f"{tmp_path}/out", single_file
    )
    assert read_output_lines(tmp_path / "out") == [
        "\t",
        "100\t",
        "99\ta\tb",
        "Z\t ",
        'é\t"q"',
    ]
    assert (len(list((tmp_path / "out").glob("part-*"))) == 1) == single_file


@pytest.mark.parametrize("single_file", [False, True])
def test_sort_keyed_text_preserves_key_bom_at_file_start(spark, tmp_path, single_file):
    rows = [(f"\ufeff{i}", "value") for i in range(10, 40)]
    lines = [(i, "a.txt", "\t".join(row)) for i, row in enumerate(rows)]
    write_table(tmp_path / "in.parquet", "adjacency_lines", lines)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    paths = f"{tmp_path}/in.parquet", f"{tmp_path}/out"
    assert (
        collect_sorted_rows(loading.sort_keyed_text(session, *paths, single_file))
        == rows
    )


def test_sort_keyed_text_spreads_skewed_key_across_partitions(spark, tmp_path):
    lines = [f"{i}\tx" if i % 3 else "5\tcopy" for i in range(3000)]
    (tmp_path / "in.txt").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    loading.sort_keyed_text(session, f"{tmp_path}/in.txt", f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == sorted(
        lines, key=lambda line: line.split("\t")[0]
    )
    assert (
        max(part.read_text().count("\n") for part in (tmp_path / "out").glob("part-*"))
        < 600
    )


def test_load_adjacency_can_split_hub_list_across_rows(cramped, tmp_path):
    hub_line = "0\t" + ",".join(map(str, range(300)))
    (tmp_path / "in.txt").write_text(f"{hub_line}\n{hub_line}\n7\t9,8\n7\t8\n")
    paths = f"{tmp_path}/in.txt", f"{tmp_path}/out"
    *hub_rows, non_hub_row = collect_sorted_rows(
        loading.load_adjacency(cramped, *paths, split_long_lists=True)
    )
    assert sorted(friend for _, friends in hub_rows for friend in friends) == list(
        range(300)
    )
    assert max(len(friends) for _, friends in hub_rows) <= 20
    assert non_hub_row == (7, [8, 9])


def test_load_adjacency_accepts_glob_pattern(spark, tmp_path):
    for name, line in {"a.txt": "1\t2", "b.txt": "1\t3", "c.log": "1\t4"}.items():
        (tmp_path / name).write_text(line)
    loaded_df = loading.load_adjacency(spark, f"{tmp_path}/*.txt", f"{tmp_path}/out")
    assert collect_sorted_rows(loaded_df) == [(1, [2, 3])]
    with pytest.raises(FileNotFoundError):
        loading.load_adjacency(spark, f"{tmp_path}/*.csv", f"{tmp_path}/other")
