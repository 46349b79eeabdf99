"""Data quality checks for declared constraints and business rules."""
