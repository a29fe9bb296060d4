"""Column expressions.

Each function takes a column name or SQL expression string and returns a `Column` that uses only
built-in functions. Results are independent of the session time zone and ANSI mode.
"""
