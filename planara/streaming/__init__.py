"""Streaming jobs that incrementally update tables as files arrive.

Rows can arrive arbitrarily late, so a watermark could never evict state. State is therefore kept in Parquet tables on
shared storage rather than on the executors, and each micro-batch touches only the affected partitions. All writes are
keyed by batch ID, so a stream can be stopped at any point without losing or duplicating rows.
"""
