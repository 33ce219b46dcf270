"""Streaming jobs.

Each job stores its checkpoint and results under one ``folder``. Its ``start_*`` function resumes from there with
exactly-once semantics, and its ``read_*`` function returns the results so far. By default a job processes all available
input and stops. If ``every`` is set, it keeps running with that trigger interval.
"""
