"""Reading the plan tables and raw deliveries; writing and listing snapshots."""
