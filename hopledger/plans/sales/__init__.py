"""Sales reports by product, customer and location."""
