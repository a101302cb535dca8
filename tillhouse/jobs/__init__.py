"""Scheduled jobs that read persisted tables and write downstream tables."""
