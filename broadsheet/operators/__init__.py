"""Transformations and models that take and return DataFrames, independent of storage paths."""
