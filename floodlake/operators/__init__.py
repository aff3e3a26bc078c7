"""Reusable DataFrame operators: filters, joins, windows, aggregates, geometry."""
