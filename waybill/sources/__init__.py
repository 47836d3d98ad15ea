"""Readers for the order database, the inventory store, message topics and landed files."""
