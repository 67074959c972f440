"""DataFrame-to-DataFrame operators: cleaning, joins, keys, merges, reports
and integrity checks."""
