"""The named jobs, each a function of (spark, folder) returning a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that deliver to
files or external systems also offer the delivery step in ``keyedflow.sinks``
and ``keyedflow.streaming``; the functions here return the delivered rows.
"""
