"""DataFrame-to-DataFrame steps: tokenising, counting, joining, ranking and learning."""
