"""Column expressions shared by the crosswalks and jobs.

Every function here takes and returns a ``Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""
