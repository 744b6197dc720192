"""Batch jobs that fill a warehouse, layer by layer.

Each takes a session, where to read, and the warehouse to write to. Without a warehouse, a throwaway one
is made in the shared scratch folder.
"""
