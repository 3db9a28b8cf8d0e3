"""Models trained on the collected metadata and video mentions."""
