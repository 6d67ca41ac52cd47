"""Shared Column expressions and helpers used by every job (text rules, status rules, ranking)."""
