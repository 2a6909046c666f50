"""Column logic as Spark SQL expressions.

Each function takes a SQL expression string, usually a column name, and returns another. The result
can be used in ``selectExpr``, ``where``, ``spark.sql`` or a stored table's partition expression, and
is sent to the JVM in a single call regardless of its size. None of them uses Python UDFs.
"""
