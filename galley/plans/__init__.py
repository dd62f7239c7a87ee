"""Jobs that load, model and refresh the bronze, silver and gold layers of the warehouse."""
