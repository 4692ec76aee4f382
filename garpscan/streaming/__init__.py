"""Structured Streaming versions of ingestion, curation and re-screening.

Every job reads its input with ``readStream`` from a folder of parquet files,
processes each micro-batch with ``foreachBatch`` into tables that act as
its state, and keeps a checkpoint so a restart neither loses nor repeats a
batch.  Batch writes are idempotent (same batch, same partitions), which is
what lets a replayed batch after a failure leave the same tables.
"""
