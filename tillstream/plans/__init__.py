"""Batch jobs.

Each job takes `(spark, data_dir)`, reads the bank's tables from that directory and returns its result.
Jobs that write tables also take a `target`.
"""
