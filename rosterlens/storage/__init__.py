"""Storage for intermediate results and published job output."""
