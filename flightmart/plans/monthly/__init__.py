"""Jobs over the monthly delay statistics, from CSV download to warehouse tables."""
