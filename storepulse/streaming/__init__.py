"""Long-running Structured Streaming jobs and their idempotent sinks."""
