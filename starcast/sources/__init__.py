"""Readers and writers for typed tables, CSV files, working files and persisted state."""
