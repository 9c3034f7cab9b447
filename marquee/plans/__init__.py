"""End-to-end jobs chaining readers, operators and writers."""
