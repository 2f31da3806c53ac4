"""Structured Streaming jobs that keep tables and exports current as input arrives.

Every job runs with a checkpoint folder, so a stop and restart resumes where
it left off; ``trigger(availableNow=True)`` processes what has arrived and
stops, which suits scheduled runs.
"""
