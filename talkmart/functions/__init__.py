"""Column expressions that use only Spark's built-in functions.

Malformed values return null instead of raising an error. Results are independent of the session
time zone and ANSI mode.
"""
