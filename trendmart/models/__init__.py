"""Prediction, segmentation, topic and anomaly detection models built on warehouse data."""
