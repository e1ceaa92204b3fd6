"""DataFrame operators: pure functions from input DataFrames to a result DataFrame."""
