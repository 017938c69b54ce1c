"""Structured Streaming jobs over arriving measurement files and CSV uploads.

Every job reads a folder as a file stream, keeps its progress in a checkpoint
folder (so a restart resumes without losing or repeating input) and writes
its output exactly once: append-only outputs through the Parquet file sink,
updated aggregates through ``foreachBatch`` writes keyed by batch id that a
replayed batch overwrites.
"""
