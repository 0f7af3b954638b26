"""Monitoring rules implemented as DataFrame transformations."""
