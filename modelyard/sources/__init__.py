"""Readers and writers. Paths may be local or on a shared file system or object store."""
