"""Training, scoring and persistence for price direction classifiers."""
