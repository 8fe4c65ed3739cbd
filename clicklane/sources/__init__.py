"""Readers of the warehouse tables and raw lines, and writers of report folders."""
