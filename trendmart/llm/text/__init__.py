"""Text processing utilities: Spark expressions and array operations that run inside tasks."""
