"""Structured Streaming jobs that apply the order rules and maintain running totals.

Each job factory returns a ``LiveJob``, which can be started on any streaming DataFrame. The job stores its
checkpoint and tables in an output folder and resumes from there on restart. Each ``stream_*`` function
runs its job once over the stored table as a backfill, then over any new files in ``inbox``, and returns
the written output.

Job state is kept in the output tables rather than a state store, so rows may arrive arbitrarily late.
"""
