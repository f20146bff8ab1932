"""Prefix filtering finds all similar lists of ordinary ids without MinHash banding."""

import random
from itertools import combinations
from unittest.mock import Mock

from kithgraph.analytics import lookalikes
from tests.support import create_graph, collect_sorted_rows


def test_finds_all_similar_ordinary_lists_without_banding(spark, monkeypatch):
    rng = random.Random(0)
    lists = {
        user: set(rng.sample(range(18), rng.randint(4, 15))) for user in range(150)
    }
    band_keys_spy = Mock(wraps=lookalikes._band_keys)
    monkeypatch.setattr(lookalikes, "_band_keys", band_keys_spy)
    sizes = [
        (a, b, len(lists[a] & lists[b]), len(lists[a] | lists[b]))
        for a, b in combinations(lists, 2)
    ]
    expected = [
        (a, b, n, n / union_size)
        for a, b, n, union_size in sizes
        if n >= 5 and 5 * n >= 3 * union_size
    ]
    assert (
        collect_sorted_rows(lookalikes.find_similar_lists(create_graph(spark, lists)))
        == expected
    )
    assert not band_keys_spy.called


def test_finds_similar_lists_across_prefix_filter_length_limit(spark):
    lists = {1: set(range(4000)), 2: set(range(5000))}
    assert collect_sorted_rows(
        lookalikes.find_similar_lists(create_graph(spark, lists))
    ) == [(1, 2, 4000, 0.8)]
