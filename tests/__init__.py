"""Test suite for modelyard."""
