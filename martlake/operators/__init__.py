"""DataFrame operators: relational steps, profiling and cleaning, grouping, joins, catalog and user functions."""
