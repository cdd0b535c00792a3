"""Structured Streaming jobs that incrementally update tables as new files arrive.

Each function returns a configured writer. Set a trigger and start it, or pass it to
`run_available_now`. No job uses a watermark: records can arrive months late and must not be dropped.
"""
