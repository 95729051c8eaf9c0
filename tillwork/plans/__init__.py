"""Batch jobs, grouped by domain.

A job is a function ``job(spark, source)`` that returns a DataFrame. ``source`` is a directory of Parquet
tables or a ``Database``. A job that modifies data also takes ``out_dir`` and writes the new state of
the modified tables there. Jobs never modify their input and are idempotent: rerunning with the same
output directory only writes what is missing.
"""
