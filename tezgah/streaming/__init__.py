"""Structured Streaming jobs: file-landing ingest, triggered insert-only merges,
windowed aggregates and alert publishing.

Every query keeps its own checkpoint. Per-batch writers put each micro-batch
into its own `batch_id=<n>` partition and overwrite only that partition, so a
batch replayed after a failure replaces its earlier attempt instead of adding
to it.
"""
