"""DataFrame operators that Spark does not provide, designed to handle heavily skewed keys."""
