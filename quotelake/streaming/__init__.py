"""Structured Streaming jobs. None uses a watermark, so late-arriving quotes are never dropped."""
