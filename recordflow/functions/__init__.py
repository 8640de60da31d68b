"""Scalar functions implemented as Spark SQL expressions.

Every function takes and returns SQL expression strings, for use with ``selectExpr``, ``where``
or ``F.expr``. The expressions use only Spark's built-in functions, and a wide projection is sent
to the JVM in one call instead of one call per expression node.
"""
