"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads its input tables from that directory and returns its result. Jobs
that write tables, models or reports also take an ``output_dir``.
"""
