"""Batch jobs.

Each job writes its tables to separate subdirectories of an output directory, overwriting the
previous run's output, and returns its main result.
"""
