"""Readers of the landed poll log, the play topic and the history table."""
