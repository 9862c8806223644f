"""Structured Streaming jobs that update tables incrementally as scans arrive.

No job sets a watermark, because sites deliver months late and late runs must still be included.
Each job's result therefore matches its batch equivalent regardless of arrival order.
"""
