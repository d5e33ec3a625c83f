"""Operators on DataFrames: windows, rankings, watermarks, running aggregates, joins and state."""
