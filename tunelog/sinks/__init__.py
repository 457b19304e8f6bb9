"""Writers of topic messages and history table rows."""
