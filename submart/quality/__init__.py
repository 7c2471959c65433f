"""Data quality: issue logging, pre-load validation and post-load acceptance checks."""
