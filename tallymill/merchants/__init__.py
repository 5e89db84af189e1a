"""Entity resolution for merchant names."""
