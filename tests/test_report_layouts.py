"""All report layouts reuse a single computation of common friends."""

from unittest.mock import Mock

from kithgraph.plans.report_steps import format_reports
from kithgraph.sources import scratch


def test_all_layouts_share_one_intersection(spark, odd_dir, monkeypatch, capsys):
    write_spy = Mock(wraps=scratch._write)
    monkeypatch.setattr(scratch, "_write", write_spy)
    for df in [
        format_reports(spark, odd_dir),
        *(call.args[0] for call in write_spy.call_args_list),
    ]:
        df.explain("formatted")
    assert capsys.readouterr().out.count("array_intersect") == 1
