"""End-to-end tests of the four reports, checking exact text output from text input."""

from datetime import date

import pytest

from kithgraph.jobs import reports as report_jobs
from kithgraph.jobs.reports import ExportReports
from tests.support import create_df, read_output_lines, collect_sorted_rows

AS_OF = date(2020, 1, 1)

# Synthetic data. The lines for users 3 and 5 are valid despite trailing separators, those for 7 and
# 8 are malformed, and the edges from 6 and 9 are not reciprocated.
ADJACENCY_TEXT = """\
1\t2,3,4,10
2\t10,4,3,1
3\t1,2,
4\t1,2,5
5\t4\t
6\t1,2
7\t
8\t1\t2
9\t10
10\t1,2
"""

# Synthetic data. User 2 has two records, and those for 9 and 10 have the wrong number of fields.
PROFILE_TEXT = """\
1,Ann,Ames,1 Oak St,Austin,Texas,73301,US,ann,1/5/1990
2,Old,Row,0 Old Rd,Nome,Alaska,99762,US,old,1/1/1900
2,Ben,Boyd,2 Elm St,Boston,Massachusetts,02108,US,ben,01/05/1980
 3,Cy,Cole,3 Ash St,Dayton,Ohio,45402,US,cy,2/30/2000
4,Di,Dunn,4 Fir St,Reno,Nevada,89501,US,di,6/15/1950
5,Ed,Eng,Unit 5: Bay Rd,Miami,Florida,33101,US,ed,unknown
6,Flo,Fox,6 Yew St,Provo,Utah,84601,US,flo,2/4/2021
9,Gil,Gray,9 Bay St,Salem,Oregon,97301,US,gil,
10,Hal,Hart,"10 Elm St, Apt 2",Tulsa,Oklahoma,74103,US,hal,3/3/1970
"""

EXPECTED_MUTUAL_FRIENDS = [
    *("1,10\t2,", "1,2\t3,4,10,", "1,3\t2,", "1,4\t2,", "1,6\t"),
    *("2,10\t1,", "2,3\t1,", "2,4\t1,", "2,6\t", "4,5\t", "9,10\t"),
]
EXPECTED_TOP_PAIRS = [
    *("1,2\t3", "1,3\t1", "1,4\t1", "1,10\t1", "2,3\t1"),
    *("2,4\t1", "2,10\t1", "1,6\t0", "2,6\t0", "4,5\t0"),
]
EXPECTED_YOUNGEST_FRIENDS = [
    "1\t1 Oak St,Austin,Texas,19",
    "10\tnull,30",
    "2\t2 Elm St,Boston,Massachusetts,19",
    "3\t3 Ash St,Dayton,Ohio,30",
    "4\t4 Fir St,Reno,Nevada,0",
    "5\tUnit 5: Bay Rd,Miami,Florida,69",
    "6\t6 Yew St,Provo,Utah,30",
]


@pytest.fixture
def export(spark, tmp_path):
    (tmp_path / "adjacency.txt").write_text(ADJACENCY_TEXT)
    (tmp_path / "profiles.txt").write_text(PROFILE_TEXT)
    return ExportReports(spark, f"{tmp_path}/adjacency.txt", f"{tmp_path}/profiles.txt")


def test_mutual_friends_are_sorted_lexicographically_by_key(export, tmp_path):
    export.write_mutual_friends(f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == EXPECTED_MUTUAL_FRIENDS


def test_pair_filter_accepts_list_or_dataframe_in_any_order(spark, export, tmp_path):
    requested_pairs = [(2, 1), (1, 2), (10, 9), (3, 4), (5, 5)]
    pairs_df = create_df(
        spark, [*requested_pairs, (1, None)], "user_a long, user_b long"
    )
    for name, pairs in {"literals": requested_pairs, "table": pairs_df}.items():
        export.write_mutual_friends(f"{tmp_path}/{name}", pairs)
        assert read_output_lines(tmp_path / name) == ["1,2\t3,4,10,", "9,10\t"]


def test_empty_pair_filter_writes_empty_report(export, tmp_path):
    export.write_mutual_friends(f"{tmp_path}/out", [])
    assert read_output_lines(tmp_path / "out") == []
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_top_pairs_writes_single_ranked_file_and_all_counts(export, tmp_path):
    export.write_top_pairs(f"{tmp_path}/out", f"{tmp_path}/counts")
    assert read_output_lines(tmp_path / "out") == EXPECTED_TOP_PAIRS
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert sorted(read_output_lines(tmp_path / "counts")) == sorted(
        [*EXPECTED_TOP_PAIRS, "9,10\t0"]
    )


@pytest.mark.parametrize(
    ("users", "expected"),
    [
        ((1, 2), ["1,2\t[Cy:Ohio,Di:Nevada]"]),
        ((10, 1), ["1,10\t[Ben:Massachusetts]"]),
        ((4, 5), ["4,5\t[]"]),
        ((1, 6), ["1,6\t[]"]),
        ((3, 4), []),
        ((1, 1), []),
        ((77, 2**62), []),
    ],
)
def test_writes_mutual_friend_profiles(export, tmp_path, users, expected):
    export.write_mutual_friend_profiles(f"{tmp_path}/out", *users)
    assert read_output_lines(tmp_path / "out") == expected


def test_min_friend_age_report_is_sorted_lexicographically_by_id(export, tmp_path):
    export.write_top_users_by_min_friend_age(
        f"{tmp_path}/out", f"{tmp_path}/ages", AS_OF
    )
    assert read_output_lines(tmp_path / "out") == EXPECTED_YOUNGEST_FRIENDS
    assert len(list((tmp_path / "out").glob("part-*"))) == 1


def test_min_friend_age_ranking_breaks_ties_by_smaller_id(export, tmp_path):
    export.write_top_users_by_min_friend_age(
        f"{tmp_path}/out", f"{tmp_path}/ages", AS_OF, k=3
    )
    assert read_output_lines(tmp_path / "ages") == ["5\t69", "3\t30", "6\t30"]


def test_invalid_arguments_fail_before_writing_output(spark, export, tmp_path):
    existing_dir = tmp_path / "taken"
    new_dir = tmp_path / "fresh"
    existing_dir.mkdir()
    with pytest.raises(FileExistsError):
        export.write_mutual_friends(str(existing_dir))
    with pytest.raises(FileExistsError):
        export.write_top_pairs(str(existing_dir), str(new_dir))
    with pytest.raises(FileExistsError):
        export.write_top_users_by_min_friend_age(str(new_dir), str(existing_dir), AS_OF)
    with pytest.raises(ValueError, match="overlap"):
        export.write_top_pairs(str(new_dir), f"{new_dir}/inside")
    with pytest.raises(ValueError, match="at least one place"):
        export.write_top_pairs(f"{new_dir}/out", f"{new_dir}/counts", k=0)
    with pytest.raises(ValueError, match="profile path"):
        ExportReports(spark, export.adjacency_path).write_mutual_friend_profiles(
            str(new_dir), 1, 2
        )
    with pytest.raises(FileNotFoundError):
        ExportReports(spark, export.adjacency_path, f"{tmp_path}/missing.txt")
    assert not new_dir.exists()


def test_resumed_run_keeps_completed_reports_and_rewrites_the_rest(
    export, tmp_path, monkeypatch
):
    root = tmp_path / "reports"
    write_keyed_text = report_jobs.write_keyed_text

    def interrupt_after_top_pairs(df, path, **options):
        write_keyed_text(df, path, **options)
        if "top_pairs" in path:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(report_jobs, "write_keyed_text", interrupt_after_top_pairs)
        export.write_all(str(root), 1, 2, AS_OF)
    assert [folder.name for folder in root.glob("[a-z]*")] == ["mutual_friends_report"]
    completed_files = set((root / "mutual_friends_report").iterdir())

    # Simulate the partial output left by an interrupted rename on an object store.
    (root / "mutual_friend_profiles").mkdir()
    (root / "mutual_friend_profiles" / "part-0").write_text("1,2\t[Cy")

    assert collect_sorted_rows(export.write_all(str(root), 2, 1, AS_OF)) == [
        ("mutual_friend_profiles", 1),
        ("mutual_friends_report", 11),
        ("top_pairs_by_mutual_count", 10),
        ("top_users_by_min_friend_age", 7),
    ]
    assert set((root / "mutual_friends_report").iterdir()) == completed_files
    assert read_output_lines(root / "top_pairs_by_mutual_count") == EXPECTED_TOP_PAIRS
    assert read_output_lines(root / "mutual_friend_profiles") == [
        "1,2\t[Cy:Ohio,Di:Nevada]"
    ]
    assert (
        read_output_lines(root / "top_users_by_min_friend_age")
        == EXPECTED_YOUNGEST_FRIENDS
    )
    with pytest.raises(ValueError, match="other arguments"):
        export.write_all(str(root), 1, 3, AS_OF)
