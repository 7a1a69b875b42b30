"""DataFrame -> DataFrame operators: sequences, windows, joins, routing, state."""
