"""Training, tuning and inference for the message classifiers."""
