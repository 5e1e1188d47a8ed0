"""Schema inference and drift detection for incoming text files."""
