"""Streaming jobs that update tables from incoming collector output and fetch log files.

Records can arrive any number of months late and must still be processed, so no job uses a
watermark. Each job checkpoints alongside its output and can be stopped and restarted at any time.
"""
