"""Listening behaviour analytics computed from the event log: sessions, playtime, engagement and affinity."""
