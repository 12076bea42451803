"""Readers and writers for the platform's tables and export files."""
