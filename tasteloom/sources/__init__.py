"""Readers for rating files and feeds, and crash-safe table writers."""
