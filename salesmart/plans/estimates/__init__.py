"""Sketch-based approximations and machine learning models trained on order data."""
