"""Structured Streaming jobs over the till feed and the arriving export files.

Each job reads its source as a stream, keeps its state in the checkpoint
folder it is given, writes each micro-batch idempotently, and runs with an
available-now trigger: it processes whatever has arrived and stops. Run it
again later and it resumes from its checkpoint, without losing or doubling
an event.
"""
