"""Structured Streaming forms of the jobs (``jobs``) and their runner (``runner``)."""
