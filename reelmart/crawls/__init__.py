"""Parse saved responses from the ranked title search and audit the crawls that fetched them."""
