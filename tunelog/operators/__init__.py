"""DataFrame-to-DataFrame operators of the producer and loader jobs and the history reports."""
