"""Structured Streaming jobs over the vehicle ping feed and their sources, locations and checkpoints."""
