"""Folders, scratch space and versioned outputs on any Hadoop file system."""
