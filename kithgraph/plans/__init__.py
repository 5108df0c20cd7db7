"""Query plan helpers that bound task size under key skew, and shared scratch tables."""
