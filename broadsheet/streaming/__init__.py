"""Streaming jobs that update tables as click events arrive.

They use no watermark: late rows are never dropped, so results do not depend on arrival order or
micro-batch boundaries. A job restarted with the same output directory resumes where it stopped,
without losing or duplicating rows.
"""
