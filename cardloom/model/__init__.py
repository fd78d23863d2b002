"""Gradient-boosted regression on MLlib: inputs, training, cross-validation and reports."""
