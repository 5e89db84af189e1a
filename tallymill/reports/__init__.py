"""Business reports over the warehouse."""
