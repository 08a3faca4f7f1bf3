"""Readers and writers for the input feeds, stored tables and CSV formats."""
