"""Readers and writers for landed feeds, stored tables, text exports and the state store."""
