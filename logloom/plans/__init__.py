"""Predefined queries over a directory of Parquet tables (see ``sources.tables``).

Each query is a function of ``(spark, data_dir)`` that passes the tables to the library's operators.
Queries that write data use a new scratch directory; call the job directly to choose the output path.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query gives a simple reference
implementation in the DuckDB dialect. The library never runs these; tests compare each query with its reference.
"""
