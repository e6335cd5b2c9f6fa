"""Prediction and clustering models trained on historical warehouse data."""
