"""Readers and writers for input tables, drop folders, JSON logs and the warehouse."""
