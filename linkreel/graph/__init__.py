"""Iterative algorithms on the redirect and related-video graphs."""
