"""Column functions and per-token helpers used by the operators."""
