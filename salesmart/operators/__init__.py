"""DataFrame operators: cleaning, aggregation, features, clustering and quality checks."""
