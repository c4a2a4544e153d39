"""Runnable jobs: each takes a session and the folder of stored tables.

``agroflux.jobs.batch`` holds the bounded jobs and reports,
``agroflux.jobs.streams`` the Structured Streaming jobs.
"""
