"""Domain-agnostic DataFrame operators that are safe under heavy key skew."""
