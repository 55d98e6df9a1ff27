"""Readers of archives, bucket listings and the stored trips table."""
