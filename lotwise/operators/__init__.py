"""DataFrame-to-DataFrame steps of the billing job: demand, allocation, pricing."""
