"""Runnable plans: one function per query over a folder of tables, and the batch jobs."""
