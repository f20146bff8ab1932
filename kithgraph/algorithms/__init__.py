"""Iterative graph algorithms that checkpoint their state to shared scratch storage."""
