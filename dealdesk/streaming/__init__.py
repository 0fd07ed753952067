"""Incremental jobs on Structured Streaming, built from the same operators as the batch jobs."""
