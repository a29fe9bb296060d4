"""Reusable DataFrame transformations. The row-wise ones also work on streaming DataFrames."""
