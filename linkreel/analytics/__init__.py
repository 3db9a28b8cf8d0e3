"""Reports on source tables, metadata stores and video sharing activity."""
