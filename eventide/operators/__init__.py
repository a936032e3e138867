"""Reusable DataFrame operators: windows, ranking, lateness, caps, patterns, joins."""
