"""Array kernels that run inside Spark tasks, on blocks whose size is already bounded upstream."""
