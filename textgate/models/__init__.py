"""Models trained on requests and their reviews."""
