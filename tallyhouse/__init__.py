"""Election analytics on Spark: builds curated tables, reports and a win prediction model from raw data."""

__version__ = "0.1.0"
