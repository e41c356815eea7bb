"""Scans of stored and landed tables, and the writers that go with them."""
