"""Shared test utilities: test data builders and result comparison helpers."""
