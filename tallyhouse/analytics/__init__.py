"""Reports on the silver and gold layers: the dashboard, the candidate explorer and exploratory statistics."""
