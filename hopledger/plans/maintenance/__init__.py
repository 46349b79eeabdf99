"""Table maintenance jobs: storage layout, extracts, incremental aggregates and purges."""
