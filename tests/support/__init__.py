"""Test table builders and simple, unoptimized reference implementations of the rules."""
