"""Test data builders and pure-Python validation helpers."""
