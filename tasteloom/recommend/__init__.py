"""Top-k recommendations for users and items."""
