"""Multi-step pipelines: ingestion, curation with a quality gate, and the end-to-end refresh to gold."""
