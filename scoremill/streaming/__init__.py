"""Streaming jobs that process a table's new files and resume from a checkpoint on restart."""
