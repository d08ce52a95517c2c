"""Structured Streaming jobs: ingestion, archiving, live alerting and rollup maintenance.

Every job checkpoints its progress, so a stopped job resumes after the last
committed micro-batch.  Sinks are files (Parquet or JSON lines) or, where a
Kafka connector is on the classpath, Kafka topics.
"""
