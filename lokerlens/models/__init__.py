"""Spark ML and statistical models fitted to the cleaned postings."""
