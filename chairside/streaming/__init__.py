"""Structured Streaming jobs that update stored results as files arrive.

Records can arrive months late and must still be included, so no job uses a watermark.
"""
