"""Rating data profiling and model diagnostics, to guide training and assess reliability."""
