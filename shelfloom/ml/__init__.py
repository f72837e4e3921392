"""Feature engineering and model training, evaluation, persistence and inference."""
