"""Ingestion of source data into the bronze layer, and pre-load audits of source files."""
