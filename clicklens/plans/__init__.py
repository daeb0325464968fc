"""Runnable jobs: read a data folder, run a report, write where asked."""
