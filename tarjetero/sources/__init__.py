"""Readers for stored tables, raw CSV files and workbooks, and replayed streams."""
