"""Storage layer: schemas, input tables, the store and scratch space."""
