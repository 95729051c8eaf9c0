"""Table I/O: schema definitions, input folders, outputs and scratch storage."""
