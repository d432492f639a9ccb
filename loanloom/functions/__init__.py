"""Row-level expressions.

Each helper takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``expr``.
The tables have hundreds of columns, and a SQL string needs only one JVM call per expression,
whereas ``Column`` objects need several calls per operator.
"""
