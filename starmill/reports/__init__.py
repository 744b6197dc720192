"""Star schema reports, built from a loaded warehouse or directly from source tables.

Sales lines are pre-aggregated before joins wherever possible. Window functions run only over daily or
monthly aggregates, so window size is bounded by the date range rather than the data volume.
"""
