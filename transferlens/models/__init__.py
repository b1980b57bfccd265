"""Models learned from transfer tables."""
