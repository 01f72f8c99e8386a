"""Job posting analytics. Each analysis takes DataFrames and rule objects and returns a DataFrame."""
