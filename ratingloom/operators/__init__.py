"""DataFrame operators: joins, ranking, sampling, splitting, profiling and matrix operations."""
