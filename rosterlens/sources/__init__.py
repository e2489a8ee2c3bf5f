"""Readers for stored tables, CSV files, XLSX workbooks and the university's web service."""
