"""Structured Streaming front-ends: new landing files and the message log."""
