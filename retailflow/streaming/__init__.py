"""Structured Streaming jobs over the raw export as it arrives.

Every job reads the export folder as a file stream and processes each
micro-batch with ``foreachBatch``. All state lives in Parquet folders keyed by
micro-batch id (``<state>/<table>/batch=<id>``): a batch reads the state of
earlier batches only and overwrites its own folder, so replaying a batch after
a restart rewrites the same rows and nothing is emitted twice. Spark's stream
checkpoint records which batches have committed.
"""
