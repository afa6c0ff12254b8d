"""Readers for inputs with declared schemas, and writers for tables, models and documents."""
