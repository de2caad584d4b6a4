"""Readers and writers for input tables with explicit schemas, text files, and stored collections."""
