"""Streaming jobs that incrementally update an output table as new Parquet files arrive.

Each job takes a session, a data folder, an output folder and a ``Pace``, and returns its
output table when it stops. When restarted with the same output folder, it resumes from its
checkpoint. Results do not depend on arrival order, batch size or restarts, and late data is never
dropped.
"""
