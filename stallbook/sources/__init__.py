"""Readers and writers for source extracts, partner files, and warehouse and result tables."""
