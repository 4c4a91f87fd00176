"""Readers and writers for tables, vector collections and exports."""
