"""Sources: table readers, topic decoding, the event generator and ordered landing."""

from tideway.sources import generator, tables

__all__ = ["generator", "tables"]
