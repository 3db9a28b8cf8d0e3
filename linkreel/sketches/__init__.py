"""Approximate queries based on compact, mergeable sketches."""
