"""Probability of default (PD) model: feature preparation, training, scoring and evaluation."""
