"""Batch jobs and named reports over a data folder."""
