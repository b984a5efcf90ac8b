"""Ranking, prediction and clustering models fitted to the ratings."""
