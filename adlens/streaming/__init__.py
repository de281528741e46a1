"""Continuously maintained reports and profiles with Structured Streaming."""
