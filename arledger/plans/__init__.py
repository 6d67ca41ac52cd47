"""Composed runs built from several operators, and writing a run's tables as a new version."""
