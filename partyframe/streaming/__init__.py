"""Structured Streaming jobs.

Each ``start_*`` function takes a stream and an output folder for its tables and checkpoint. A job restarted on the same
folder resumes from its checkpoint without losing or duplicating rows. It stops after processing all available input,
unless given a trigger ``interval`` such as ``"1 minute"``. No job sets an event-time watermark, because late rows must
still be processed.
"""
