"""Structured Streaming jobs over the change feed and the header exports.

Each job is a ``StreamJob`` that streams files from input directories, with a companion function that replays the
archived feed through it. No job uses a watermark, because changes can arrive days late and must not be dropped.
"""
