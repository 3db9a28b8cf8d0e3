"""Structured Streaming versions of the collectors and of the reports that must stay up to date."""
