"""Clients for the video metadata service, with retries and rate limiting."""
