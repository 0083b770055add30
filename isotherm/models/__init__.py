"""Spark ML models trained on the readings and evaluated on held-out data."""
