"""Catalogue pricing jobs."""
