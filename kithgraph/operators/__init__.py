"""Skew-resistant DataFrame operators for graphs in which a few users account for most edges."""
