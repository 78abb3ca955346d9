"""Feature encoding and model training, evaluation and explainability, built on MLlib."""
