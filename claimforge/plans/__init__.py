"""Batch jobs for the quarterly refresh and the pipeline that orchestrates them."""
