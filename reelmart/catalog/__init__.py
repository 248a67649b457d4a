"""Build the title catalog from the basics and ratings dumps, summarize it and check robustness."""
