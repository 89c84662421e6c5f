"""Domain-independent DataFrame operators that tolerate data skew."""
