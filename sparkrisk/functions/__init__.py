"""Spark SQL expression builders.

Every function takes SQL expressions, usually column names, and returns a SQL expression for ``selectExpr``,
``where`` or ``F.expr``. The expressions use only built-in functions, so they run entirely in the JVM.
"""
