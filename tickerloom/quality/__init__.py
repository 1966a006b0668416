"""Data quality checks and a suite runner."""
