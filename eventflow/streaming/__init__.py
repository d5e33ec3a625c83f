"""Continuous forms of the jobs: micro-batch state kept under the query checkpoint."""
