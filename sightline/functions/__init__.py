"""Column expressions: JSON payload access, hashing and time."""
