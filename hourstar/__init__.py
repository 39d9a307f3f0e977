"""hourstar: hourly star-schema ingestion and analytics on Apache Spark.

The library lands source tables as hour partitions that can be replaced safely,
loads them into hour-partitioned warehouse tables whose schemas may grow, joins
a fact table to same-hour dimension snapshots into one wide table with nested
dimension structs, and builds grouped summary tables from it.  Around that core
it offers load auditing, dimension history, order-message totals, calendar
labels, approximate profiles and Structured Streaming variants of the loads.

Subpackages:
    sources     reading landing logs, writing landing folders and warehouse tables
    operators   DataFrame -> DataFrame building blocks (star join, totals, audits)
    functions   Column expressions (hour keys, day labels, JSON order payloads)
    plans       named jobs over a landing root: (spark, root) -> DataFrame
    streaming   Structured Streaming versions of the landing and order jobs
"""

__version__ = "0.1.0"
