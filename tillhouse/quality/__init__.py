"""Data quality checks and profiling for every layer. Each takes DataFrames and returns a DataFrame."""
