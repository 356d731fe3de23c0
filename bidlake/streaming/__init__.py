"""Structured Streaming jobs: the location funnel, primary-id profiles and the geo cache.

Each job reads appended files with the file stream source, keeps its
aggregation state in the checkpoint, and writes each micro-batch's changed
rows to an upsert log partitioned by batch id.  A replayed batch overwrites
its own partition, so a restart after a failure neither loses nor repeats
rows; readers take the latest version of each key.
"""
