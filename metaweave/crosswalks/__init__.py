"""Crosswalks from source metadata to the typed DataCite ``resource`` struct.

Each crosswalk is a shuffle-free projection: one source row in, one
``header`` and one ``resource`` struct out, built from Column expressions.
"""
