"""Generators of valid synthetic data for volume tests."""
