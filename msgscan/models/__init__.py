"""Spam model training, tuning, scoring and versioning."""
