"""A dimensional warehouse for a food-ordering service, built from PySpark DataFrame jobs."""

__version__ = "0.1.0"
