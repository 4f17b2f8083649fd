"""Structured Streaming jobs: scorers, running evaluations and current-table upserts.

Every stream reads Parquet files as they land in a folder, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` with
idempotent merges or complete-mode state, so a restarted query neither
loses nor double-counts rows.
"""
