"""Operational reports for a practice: accounts, recalls, rebookings, rooms, quotes and duplicate records."""
