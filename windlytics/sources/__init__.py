"""Readers for the raw inputs: line tables, text objects, catalog files, topics and indexes."""
