"""Column expressions. Each takes column names, uses only built-in functions and ignores the session's time zone."""
