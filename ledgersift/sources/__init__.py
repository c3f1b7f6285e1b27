"""Readers, published tables and the shared scratch space."""
