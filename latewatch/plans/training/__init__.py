"""Training data preparation, model training and experiments."""
