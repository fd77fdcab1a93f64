"""Default risk classifiers, hyperparameter tuning and model persistence."""
