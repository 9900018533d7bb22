"""Readers and writers for raw sheets, workbooks, CSV files and incremental tables."""
