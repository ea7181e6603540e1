"""Structured Streaming jobs that incrementally update stored tables.

Each job returns a `DataStreamWriter` that checkpoints alongside its tables; the caller sets the
trigger and starts it. Rows can arrive weeks late and must not be dropped, so no job sets a watermark.
"""
