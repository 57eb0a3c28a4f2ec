"""Diagnostics for unmatched and ambiguous plays, and fuzzy matching of tracks to songs."""
