"""Jobs that build the warehouse tables and keep them up to date."""
