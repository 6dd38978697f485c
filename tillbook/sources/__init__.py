"""Readers and writers for the store, feeds, report files and databases."""
