"""Data quality: validation before promotion to silver, quarantine of invalid rows, and audits of each layer."""
