"""Readers and writers: feeds (Parquet or the loader's CSV dialect) and catalog snapshots."""
