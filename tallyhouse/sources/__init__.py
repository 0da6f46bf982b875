"""Readers for input tables, landed CSV files and workbooks, sheet grids, crawled pages and JSON pages."""
