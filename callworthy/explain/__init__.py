"""Batch explanations of model predictions."""
