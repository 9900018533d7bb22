"""Measures, comparisons and rankings for exploring sales."""
