"""Column expressions and user-function extension points."""
