"""Sinks: each pairs a pure DataFrame step that shapes the payload with a
writer that runs on the executors (``foreachPartition``/``foreachBatch``).

Connections are made by factories passed in by the caller, on the executors,
once per task, so credentials and hosts are never hard-coded and the same
writer runs against a real service or an embedded stand-in.
"""
