"""Replay requests of all types against a single dataset in submission order."""
