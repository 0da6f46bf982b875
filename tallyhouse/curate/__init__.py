"""Transformations from bronze to cleaned silver tables, and from silver to gold feature tables."""
