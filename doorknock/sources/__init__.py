"""Readers and writers for input tables, stored results, uploaded files and workbooks."""
