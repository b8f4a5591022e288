"""Builders for scalar Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``F.expr``."""
