"""Column expressions that use only built-in Spark SQL functions, so they benefit from code generation."""
