"""Bounded-size models that are fitted in distributed passes over a table and applied without a shuffle."""
