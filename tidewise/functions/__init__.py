"""Column expressions shared by the operators: geography, text rules, numbers and time."""
