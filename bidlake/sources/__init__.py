"""Readers (scans) and writers (sinks) at the edges of every job."""
