"""keyedflow: keyed sensor-stream analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that takes column
names as parameters, so it composes with ``DataFrame.transform`` and runs on
batch and, where Spark allows, streaming inputs.

Sub-packages:

* ``sources``   - table loaders and validating parsers for lines and topic messages
* ``functions`` - native column functions (record number form, JVM string hash, ...)
* ``operators`` - keyed running aggregates, windows, watermarks, alerts, changelogs
* ``sinks``     - file, Kafka, JDBC, key-value and search-index writers
* ``streaming`` - Structured Streaming jobs and stateful processors
* ``plans``     - the named end-to-end jobs, each a function of (spark, folder)
"""

__version__ = "0.1.0"
