"""Readers and writers for ride data and job results."""
