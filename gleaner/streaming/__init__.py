"""Restartable streaming jobs that merge topics into the jobs table."""
