"""Built-in queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs the library on the tables in a data directory (see :class:`kithgraph.Tables`). Jobs
that write output get a new scratch directory. Where a result can be expressed in SQL, a ``*_SQL``
constant next to the query gives a simple DuckDB reference implementation that tests compare it to.
"""
