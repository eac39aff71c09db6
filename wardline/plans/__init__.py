"""Runnable jobs: each reads the stored tables under a root folder and returns its result.

Every job has the signature ``job(spark, root, **parameters) -> DataFrame``. It reads the
tables it needs from ``root`` (``<root>/<table>.parquet``), wires them through the
operators in :mod:`wardline.operators`, and returns a lazy DataFrame; nothing runs until
the caller writes or collects it. Jobs that maintain tables (refreshes, merges, snapshots)
also write them under the session's shared output folder (see :mod:`wardline.session`).
"""
