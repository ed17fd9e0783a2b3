"""Column expressions: JSON values, local time, request building, text, retail values and HTML elements."""
