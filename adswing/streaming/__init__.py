"""Streaming jobs that incrementally update stored tables as input files arrive.

Each job aggregates in Spark's state store and upserts the keys changed by each micro-batch. Upserts write
absolute values rather than deltas, so replaying a batch after a restart doesn't double-count.
"""
