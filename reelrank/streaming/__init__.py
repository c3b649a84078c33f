"""Structured Streaming jobs that incrementally update tables from the live feed of view events.

Job state is kept in Spark's state store, so a micro-batch reads no stored table and writes only
changed rows. Views can arrive years late and must still be counted, so no job sets a watermark and
state is never evicted. For a large feed, use the RocksDB state store.
"""
