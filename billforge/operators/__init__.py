"""DataFrame → DataFrame operators of the billing jobs."""
