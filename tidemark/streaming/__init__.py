"""Incremental jobs with checkpoints.

Every job takes its input, output and checkpoint locations as arguments and runs with one of
three triggers: back-to-back micro-batches, a fixed interval, or drain-and-stop
(``availableNow``). A restart from the same checkpoint resumes offsets and state, so nothing
is lost or written twice.
"""
