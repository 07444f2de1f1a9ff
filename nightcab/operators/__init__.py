"""Table operators: DataFrame in, DataFrame out, all built-in expressions."""
