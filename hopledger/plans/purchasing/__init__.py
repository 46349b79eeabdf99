"""Purchase contracts, goods receipts and suppliers."""
