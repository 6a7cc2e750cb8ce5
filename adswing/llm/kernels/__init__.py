"""NumPy and Arrow kernels that operators apply to a partition, one size-bounded slice at a time."""
