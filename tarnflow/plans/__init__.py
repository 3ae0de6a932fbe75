"""Batch jobs that build and maintain the data lake layers."""
