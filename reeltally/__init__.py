"""Compute top picks, like counts and preference models from movie ratings with Apache Spark."""
