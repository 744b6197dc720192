"""Readers for source system data: CSV files, typed tables and weekly extracts."""
