"""Scalar functions.

Each builder takes Spark SQL expression strings and returns one for use in ``selectExpr``,
``where`` or ``expr``, so the same definition works in DataFrame code and in ``CREATE FUNCTION``.
An argument may be evaluated more than once, so pass column names rather than expensive expressions.
"""
