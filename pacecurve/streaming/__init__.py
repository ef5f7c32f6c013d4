"""Incremental versions of the jobs on Structured Streaming.

Sources are folders of Parquet files that grow as feeds are published.
Every query keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it left off and never emits a row twice.
"""
