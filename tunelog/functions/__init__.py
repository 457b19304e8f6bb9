"""Column functions: JSON access, message codec and calendar parts."""
