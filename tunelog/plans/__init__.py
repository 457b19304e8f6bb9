"""Whole jobs and named reports over the poll log, the topic and the history table."""
