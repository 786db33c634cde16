"""Structured Streaming jobs: price-event alerts, inbox ingest, trending windows, live feeds.

Every job reads its source with a declared schema, keeps its progress and
state in a checkpoint folder, writes through ``foreachBatch`` with
idempotent appends, and can be run to completion with ``availableNow``.
"""
