"""Reusable DataFrame operators.

They are written so that one very hot key (a listing that holds a third of
all scrapes) never ends up as one task: "latest row per key" is a partial
aggregation, series look-backs are split into time buckets, and global
orderings use range partitioning with per-partition offsets.
"""
