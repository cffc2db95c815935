"""Structured Streaming jobs that incrementally update stored results as reviews arrive.

None of the jobs uses a watermark, because reviews can arrive months late and must still be counted exactly once.
Results do not depend on arrival order, micro-batch boundaries or restarts.
"""
