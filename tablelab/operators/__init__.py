"""Generic DataFrame operators.  Each takes column names as arguments and returns a DataFrame."""
