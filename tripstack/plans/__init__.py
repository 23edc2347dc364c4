"""Composed jobs: the layer models, refresh modes and one job per report."""
