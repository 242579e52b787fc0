"""Models that are trained on baskets, saved, and reloaded for scoring."""
