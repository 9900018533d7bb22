"""Data quality jobs that audit the raw sheets and report the effect of the cleaning rules."""
