"""Graph, profile and log analytics that run in a fixed number of passes."""
