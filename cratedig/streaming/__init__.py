"""Structured Streaming jobs: the audit log, daily audit counts, owns and upload merging as streams."""
