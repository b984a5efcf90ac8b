"""Batch jobs that read text files and write output directories, plus audits of their input."""
