"""Structured Streaming jobs over extract files landing in a folder.

Each job reads its landing folder as a file stream with a declared schema,
keeps its progress and state in a checkpoint folder, and stores results as
Parquet. Every per-batch write is idempotent, so a batch replayed after a
failure, or a restart from the checkpoint, never loses or doubles rows.
"""
