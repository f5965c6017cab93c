"""Reusable DataFrame -> DataFrame operators the jobs are assembled from."""
