"""Subscription reporting on Spark: revenue, lifetime value and data quality checks from raw CRM data."""

__version__ = "0.1.0"
