"""Lightweight statistical models, fitted with a few aggregations and applied with joins."""
