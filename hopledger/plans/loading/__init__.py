"""Data loading with validation and quarantine, and the normalised data model."""
