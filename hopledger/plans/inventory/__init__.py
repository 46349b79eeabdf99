"""Inventory jobs: stock levels, valuation and allocation."""
