"""Training, scoring, explanation, persistence and versioning of boosted-tree models."""
