"""Evaluate the detectors against injected errors and train on those labels."""
