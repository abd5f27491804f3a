"""NumPy kernels that tasks apply to a bounded chunk of their partition."""
