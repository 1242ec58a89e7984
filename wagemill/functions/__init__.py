"""Expression builders for money, periods and text, using only Spark's built-in functions.

Expressions are Spark SQL strings for use with ``selectExpr``, ``filter`` and ``expr``. This sends
a whole expression to the JVM in one call, whereas the Column API needs several per operator. Only
column names and library constants are interpolated; caller-supplied values go through ``lit``.
"""
