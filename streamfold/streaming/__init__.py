"""Structured Streaming forms of the jobs: resumable, checkpointed, exactly-once."""
