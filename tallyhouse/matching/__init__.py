"""Record linkage by fuzzy name matching."""
