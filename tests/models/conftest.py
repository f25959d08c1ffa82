"""Shared pytest configuration for the model tests."""

import pytest
