"""Readers and writers for signature, shingle, matrix and corpus tables."""
