"""Dashboard views and management metrics over prices and findings."""
