"""Named jobs over a landing root.  Each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``fact_table.parquet``,
``dimension_1.parquet``, ...).  Jobs that write create their tables in a fresh
database under the session's shared work folder (``spark.checkpoint.dir``).
"""
