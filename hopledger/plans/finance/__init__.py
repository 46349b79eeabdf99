"""Finance jobs: cash flow, payables, receivables and exchange rates."""
