"""Structured Streaming jobs: keep stores current as inputs arrive.

All three jobs run with ``trigger(availableNow=True)`` from a checkpoint
under the workspace, so a run processes whatever has arrived since the
last one, exactly once, and a restarted run resumes where it stopped.
"""
