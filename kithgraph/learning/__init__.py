"""Spark ML models trained on graph, profile and event log features."""
