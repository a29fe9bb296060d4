"""Batch jobs and reports.

Functions that take `(spark, data_dir)` are named jobs: they read a snapshot directory without
modifying it and return their result. The other functions in each module apply the same logic to
arbitrary DataFrames and tables.
"""
