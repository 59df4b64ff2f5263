"""Batch jobs.  Each job is a function of ``(spark, data_dir, **params)``
that reads the stored tables under ``data_dir`` and returns a DataFrame."""
