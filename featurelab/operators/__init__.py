"""DataFrame-in, DataFrame-out operators over labelled feature tables."""
