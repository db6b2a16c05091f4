"""NumPy and Arrow routines that the corpus operators run on bounded blocks inside tasks."""
