"""Column functions used inside the jobs: text, votes, JSON transactions, record encodings."""
