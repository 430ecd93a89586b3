"""DataFrame operators: validation, joins, merges, aggregations and reports."""
