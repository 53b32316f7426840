"""Storage for results: catalog tables and scratch space that survives executor loss."""
