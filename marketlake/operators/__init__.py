"""DataFrame-to-DataFrame operators of the refresh and reporting flows."""
