"""Compact data sketches for approximate queries that would otherwise require a full-table shuffle."""
