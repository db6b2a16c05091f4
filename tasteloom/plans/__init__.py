"""End-to-end jobs that turn files into saved models and recommendations, and their algorithms."""
