"""NumPy kernels that run inside Spark tasks, each on a block of bounded size."""
