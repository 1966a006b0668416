"""Default OpenMP to one thread: the tests' linear algebra is small, and more threads would only contend with Spark."""

import os

os.environ.setdefault("OMP_NUM_THREADS", "1")
