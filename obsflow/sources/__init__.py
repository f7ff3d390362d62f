"""Readers and writers for the delivered tables and staged results."""
