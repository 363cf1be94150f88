"""Spark SQL expression builders that take and return SQL strings.

A contract expands to hundreds of expression nodes. A SQL string reaches the JVM in one Py4J call,
whereas `Column` objects need several calls per node. Pass the result to `selectExpr` or `F.expr`.
"""
