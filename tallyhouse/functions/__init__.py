"""Row-level expressions that use only Spark's built-in functions.

Functions named `*_sql` take and return Spark SQL strings. Profiling a wide table needs thousands
of expression nodes, and a SQL string reaches the JVM in one call, whereas `Column` objects need
several per node. The other functions take a column name and return a `Column`.
"""
