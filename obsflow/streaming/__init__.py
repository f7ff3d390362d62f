"""Incremental matching of production rows as they arrive."""
