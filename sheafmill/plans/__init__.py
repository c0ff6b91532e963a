"""Declarative pipeline datasets and their refresh rules."""
