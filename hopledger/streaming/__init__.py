"""Structured Streaming versions of the batch jobs.

Each has a builder that takes a streaming DataFrame and returns a `StreamJob`, and a `stream_*` entry point
that processes all available data in a stored table. All jobs resume from their output folder on restart.
None uses a watermark, because duplicate or backdated rows must be recognised however late they arrive.
"""
