"""Batch jobs that store their results.

Each takes a session, a data folder and an output folder. Without an output folder, a job writes to
a new one in the session's shared folder. Outputs replace those of an earlier run, so a job that
was stopped is simply run again.
"""
