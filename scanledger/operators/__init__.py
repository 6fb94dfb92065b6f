"""DataFrame operators over the warehouse tables; each handles every key at once."""
