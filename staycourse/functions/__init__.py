"""Builders for row-level Spark SQL expression strings, for ``selectExpr``, ``where`` and ``expr``.

Most expressions are applied to dozens of columns at once. A SQL string needs one JVM call per
column, whereas ``Column`` objects need several calls per operator.
"""
