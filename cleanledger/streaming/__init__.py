"""Streaming intake of new orders."""
