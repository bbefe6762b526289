"""Spark SQL expression builders.

Builders return SQL strings, so rules can be declared as data before a session exists and passed to
``selectExpr``, ``where`` or ``functions.expr``. All generated expressions run in the JVM.
"""
