"""Column expressions: parsing, missing values, hashing, aggregates and error metrics."""
