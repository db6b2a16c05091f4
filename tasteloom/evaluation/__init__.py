"""Model evaluation. All functions expect valid ratings and count duplicate rows separately."""
