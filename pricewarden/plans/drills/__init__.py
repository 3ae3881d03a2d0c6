"""Drills that inject known pricing errors into real or synthetic prices to test the detectors."""
