"""A weakly supervised text quality classifier, trained only on heuristic labels."""
