"""Structured Streaming jobs. Each call processes all available files, updates its tables and stops."""
