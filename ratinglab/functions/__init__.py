"""Column expressions. All use built-in Spark functions so they stay within whole-stage codegen."""
