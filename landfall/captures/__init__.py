"""Payload-agnostic operations on the capture archive: time slices, health checks and maintenance.

These functions take capture rows with an additional `hub` column identifying the source hub.
"""
