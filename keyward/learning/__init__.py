"""Models trained on the logs, each with an evaluation metric for held-out data."""
