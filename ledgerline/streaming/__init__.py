"""Structured Streaming versions of the recurring jobs.

Each stream writes its micro-batches through ``foreachBatch`` into
per-batch folders (``batch_id=<n>``).  A batch whose folder already holds a
committed write (``_SUCCESS``) is skipped when the batch is replayed after a
restart, and every batch is also de-duplicated against what earlier batches
stored, so a replay never adds or changes rows.  Progress lives in the
checkpoint folder the caller passes.
"""
