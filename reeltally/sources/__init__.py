"""Readers and writers for typed tables, text lines, output directories and versioned tables."""
