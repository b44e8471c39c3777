import os

# Test matrices are tiny, and idle BLAS threads would busy-wait on the cores that Spark needs.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
