"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Logs and page captures can arrive days late and must still be processed, so no job sets a watermark. Rerunning
a job with the same ``output`` folder resumes from its checkpoint.
"""
