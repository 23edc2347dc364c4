"""Readers for the trip source, the change log, the lookups and the CSV landing folder."""
