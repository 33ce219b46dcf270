"""Batch jobs that run operators or reports on their input and write the results."""
