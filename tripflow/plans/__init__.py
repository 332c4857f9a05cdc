"""Batch jobs that build and maintain the stored tables: bronze, silver, gold and live."""
