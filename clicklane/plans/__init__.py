"""Jobs that read the warehouse tables and compose operators into results."""
