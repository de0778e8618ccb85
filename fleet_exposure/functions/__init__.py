"""Column-to-Column helpers: every function takes and returns a ``Column``.

All of them are built from Spark SQL expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""
