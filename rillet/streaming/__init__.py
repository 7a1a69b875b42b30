"""Structured Streaming jobs: file and message-log streams processed in
micro-batches with checkpoints, idempotent per-batch outputs and state that
survives restarts."""
