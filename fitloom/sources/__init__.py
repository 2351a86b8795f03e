"""Data sources and sinks: input tables, line formats and job workspaces."""
