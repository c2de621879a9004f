"""Readers for the raw extracts and writers for stored report tables."""
