"""Structured Streaming jobs over landed payloads.

Each job reads landed payloads as a file stream and applies the batch job to
every micro-batch through ``foreachBatch``. Every batch step is idempotent
(upserts keep the highest seq; appends replace their own ``load``
partition, named by the micro-batch id), and progress is kept in the
checkpoint location, so a restart neither loses nor repeats a batch's
effect. No lateness cut-off is applied: a late quote goes to its own day.
"""
