"""Storage for warehouse tables, the load audit log and shared scratch space."""
