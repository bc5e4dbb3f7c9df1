"""ML models trained on warehouse data. Prediction jobs log evaluation metrics on held-out data."""
