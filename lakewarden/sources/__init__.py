"""Readers and writers for the drop folder, record stream, lake zones and result tables."""
