"""Column expressions shared by the operators: time conversions, text splitting and parsing."""
