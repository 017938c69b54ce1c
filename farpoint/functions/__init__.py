"""Column expressions shared by the operators (validity, keys, distances)."""
