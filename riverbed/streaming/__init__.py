"""The jobs as Structured Streaming queries with checkpoints, and their stream readers."""
