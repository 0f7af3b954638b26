"""Column expressions for timestamps, statuses, semi-structured JSON, parameters and message text."""
