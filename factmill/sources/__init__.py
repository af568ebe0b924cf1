"""Readers and writers for input tables, JSON files, persisted tables and reports."""
