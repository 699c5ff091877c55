"""Ratings and identity resolution, computed over the full graph of players and teams."""
