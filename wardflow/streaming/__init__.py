"""Structured Streaming jobs over the change logs and the curated tables.

Each job reads its input as a file stream with a declared schema and its own
checkpoint, and writes every micro-batch into its own folder
(``<root>/batch_id=<n>``) through ``foreachBatch``.  A retried micro-batch
finds its folder complete and writes nothing twice; a restarted query
resumes from the checkpoint.  Readers resolve the folders: append sinks
union them, upsert sinks keep the latest row per key, and complete-mode
sinks read the newest folder.
"""
