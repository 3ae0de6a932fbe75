"""Declarative data quality rules, profiling and diagnostics."""
