"""Structured Streaming jobs that keep tables current as order lines arrive."""
