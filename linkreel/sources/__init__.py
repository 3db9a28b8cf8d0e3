"""Readers and writers for source tables, JSON Lines stores, keyed tables and CSV exports."""
