"""Readers and writers for input tables, raw folders, stored tables, CSV and scratch space."""
