"""Structured Streaming jobs.

Every stream reads a folder of Parquet files as they land, keeps its progress in a
checkpoint under the shared output folder, and writes through ``foreachBatch`` in a
way that replaying a micro-batch after a restart gives the same tables: upserts keyed
by the business key, or per-batch partitions replaced by a dynamic overwrite.
"""
