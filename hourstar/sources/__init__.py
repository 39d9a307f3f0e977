"""Reading landing logs and writing landing folders and warehouse tables."""
