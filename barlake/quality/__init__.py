"""Data quality checks for provider responses, rejected rows and cleaned data."""
