"""Scalar SQL expression builders.

Each function takes and returns SQL strings, so the same expression works in ``selectExpr``,
``where`` and ``spark.sql``. All expressions run in the JVM, never fail on bad data in ANSI mode,
and are independent of the session time zone.
"""
