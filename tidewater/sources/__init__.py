"""Readers, writers and API response handling."""
