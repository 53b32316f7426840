"""Domain-independent DataFrame operators that tolerate severe key skew."""
