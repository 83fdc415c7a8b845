"""Structured Streaming jobs that keep an output table up to date.

They take the same arguments as the batch jobs, plus a ``Pace``. Checkpoints are stored in
the output folder, so a job restarted with the same folder resumes where it stopped.

Deliveries can be years late and must still count exactly once, so no job sets a watermark.
"""
