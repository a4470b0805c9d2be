"""Batch jobs for the enrollment domain, implemented as functions over DataFrames."""
