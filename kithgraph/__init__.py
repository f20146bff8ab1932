"""Friendship-graph analytics on Spark: mutual friends, reports, histories, streams and models."""

from kithgraph.jobs.reports import ExportReports
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.mutual import MutualFriends
from kithgraph.session import session_builder
from kithgraph.sources.scratch import scratch_scope
from kithgraph.sources.store import TableStore
from kithgraph.sources.tables import Tables

__all__ = [
    "ExportReports",
    "FriendGraph",
    "MutualFriends",
    "TableStore",
    "Tables",
    "scratch_scope",
    "session_builder",
]
