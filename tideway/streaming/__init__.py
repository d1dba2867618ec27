"""Structured Streaming jobs and readers of their saved state."""

from tideway.streaming import keyed, landing, pipelines, state_tables, versioned

__all__ = ["keyed", "landing", "pipelines", "state_tables", "versioned"]
