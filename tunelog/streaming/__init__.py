"""Streaming forms of the jobs: keyed repeat-suppression state, micro-batch writes and running counts."""
