"""Batch job entry points. Each reads stored tables, writes its output and reports a summary."""
