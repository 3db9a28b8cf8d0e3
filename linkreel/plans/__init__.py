"""Collection and maintenance jobs, and queries for inspecting each of their steps."""
