"""Structured Streaming jobs that keep stored tables and reports up to date.

These jobs accept arbitrarily late data, so none of them uses a watermark.
"""
