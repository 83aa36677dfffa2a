"""Column expressions shared by the ingests and reports."""
