"""Spark training and column scoring for the three classifier types."""
