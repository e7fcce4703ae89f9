"""Feature engineering, supervised learning, model evaluation and model persistence."""
