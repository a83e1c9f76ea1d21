"""Machine learning models for category classification, send failure prediction, record linkage and themes."""
