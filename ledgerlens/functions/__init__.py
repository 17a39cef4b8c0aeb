"""Column functions: JSON by field spec, dates, text, generic column operations."""
