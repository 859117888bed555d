"""Output storage: catalog tables, versioned release folders and scratch space."""
