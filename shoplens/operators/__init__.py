"""DataFrame operators: each takes the lake tables as DataFrames and returns one."""
