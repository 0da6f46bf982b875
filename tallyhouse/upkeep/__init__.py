"""Warehouse maintenance: table listing, SQL access and compaction."""
