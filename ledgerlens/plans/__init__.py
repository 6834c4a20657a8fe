"""Runnable jobs: named queries over a table folder, batch and incremental jobs."""
