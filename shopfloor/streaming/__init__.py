"""Structured Streaming jobs: feed ingest, keyed upserts and running totals.

Every query keeps its offsets (and aggregation state) in a checkpoint under
``spark.checkpoint.dir``, so after a stop or an executor loss it resumes where
it left off: no input row is lost or applied twice.
"""
