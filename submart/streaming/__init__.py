"""Structured Streaming jobs that process deliveries as they arrive.

Late data is never dropped, so there are no watermarks; state is kept on disk, in RocksDB or in the
job's stored tables. Every job resumes from the checkpoint in its target, and its result does not
depend on how the input was batched.
"""
