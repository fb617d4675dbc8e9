"""Scalar text and geometry functions composed from Spark's built-in expressions.

Every function takes SQL expression strings (usually column names) and returns one for use in ``selectExpr``,
``where`` or ``expr``. SQL strings keep nested array lambdas readable and need only a single call to the JVM.
"""
