"""vitalis: health and wearable-device analytics on Apache Spark.

The library is a set of functions from Spark DataFrames to DataFrames:
reports over customers, devices, daily health records and device sessions,
data-quality checks, validated batch updates, archiving, table maintenance and
Structured Streaming jobs.  ``vitalis.jobs`` wires each report to the stored
tables of a warehouse folder.
"""

__version__ = "0.1.0"
