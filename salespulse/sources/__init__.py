"""Readers for the delivered tables and files."""
