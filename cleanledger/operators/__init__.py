"""Profiling, cleaning, feature, outlier and validation operators."""
