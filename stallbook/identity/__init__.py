"""Customer identity: address history and record linkage."""
