"""Structured Streaming jobs over the delivered feeds.

Each job reads its input folder as a file stream, keeps its progress in a checkpoint under the
shared folder and writes idempotently, so a stop and restart at any point neither loses nor
doubles a row. ``trigger(availableNow=True)`` processes what has arrived and stops, which suits a
scheduled run; a long-running deployment uses a processing-time trigger instead.
"""
