"""Storage layer: the data lake, the warehouse, incrementally updated tables and scratch space."""
