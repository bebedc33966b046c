"""File-system helpers shared by sinks and streams."""
