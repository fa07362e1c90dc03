"""Data quality checks for the stored tables and the topic."""
