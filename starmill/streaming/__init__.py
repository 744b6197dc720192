"""Structured Streaming jobs that keep tables up to date as files and extracts land.

Each call processes everything that has arrived since the previous run and then returns, so it can be scheduled as
often as needed. These jobs accept arbitrarily late data, so none of them uses a watermark.
"""
