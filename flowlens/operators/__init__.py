"""DataFrame-to-DataFrame operators over flow tables, scores and messages."""
