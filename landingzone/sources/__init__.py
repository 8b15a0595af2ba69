"""Readers: archive tables, header CSV landings and plain delimited text."""
