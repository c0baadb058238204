"""Structured Streaming jobs: the same operators over unbounded input, with
checkpointed state, watermarks and idempotent per-batch sinks."""
