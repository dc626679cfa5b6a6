"""Structured Streaming versions of the daily fact aggregates.

Each stream reads a table folder as files arrive, keeps its aggregate in
Spark's checkpointed state store, and upserts the changed keys of every
micro-batch into a result table partitioned by day (see ``upsert``).
"""
