"""Prediction, anomaly detection and optimisation models built on the register."""
