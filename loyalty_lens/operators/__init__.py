"""Generic DataFrame operators: cleaning, joins, aggregation, ordering, settlement."""
