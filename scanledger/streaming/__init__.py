"""Structured Streaming versions of the jobs: the same answers, kept current as rows arrive."""
