"""Table operators over transfer tables."""
