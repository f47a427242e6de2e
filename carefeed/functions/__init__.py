"""Column expressions: reporting window, cleaning rules and document JSON helpers."""
