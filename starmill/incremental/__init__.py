"""Incremental loads that update tables from weekly extracts without a full reload.

A job's ``source`` is the extract directory. A table that does not exist yet is bootstrapped from the
warehouse's bronze layer, falling back to the source tables in that directory.
"""
