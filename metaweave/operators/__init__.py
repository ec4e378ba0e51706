"""DataFrame operators: routing, joins, aggregations and run bookkeeping."""
