"""Readers and writers for raw exports, stored tables, the warehouse and named datasets."""
