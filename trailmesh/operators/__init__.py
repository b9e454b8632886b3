"""Reusable DataFrame operators for searches, joins, sequences, sampling, tiles and graphs."""
