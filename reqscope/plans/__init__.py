"""Runnable jobs: each reads a folder of tables, runs operators and returns a
DataFrame (and, where the job says so, writes results)."""
