"""Batch operators from DataFrame to DataFrame."""

from tideway.operators import  logging_sink, ordering, running, windows

__all__ = [ "logging_sink", "ordering", "running", "windows"]
