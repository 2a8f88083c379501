"""Structured Streaming jobs that keep the bar tables current as the feed arrives."""
