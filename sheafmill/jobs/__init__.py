"""Batch jobs that read their input, transform it and publish tables in a warehouse."""
