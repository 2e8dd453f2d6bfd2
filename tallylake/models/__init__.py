"""Models trained on the cleaned transactions."""
