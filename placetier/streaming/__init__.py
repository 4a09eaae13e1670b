"""Structured Streaming versions of the incremental jobs.

Each job reads Parquet files arriving in a folder, keeps its progress in a
checkpoint folder (so a restart neither loses nor double-counts a batch) and
maintains a result table that is replaced batch by batch.
"""
