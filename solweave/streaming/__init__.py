"""Continuous jobs on Structured Streaming.

Every job reads its inputs with ``readStream`` from Parquet folders (or any
source giving the same columns), keeps its progress and state in a
checkpoint folder, and writes through a sink that survives restarts:
the file sink (exactly once through its commit log) or ``foreachBatch`` with
writes keyed by batch id (a replayed batch overwrites its own output).
"""
