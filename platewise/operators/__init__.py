"""DataFrame-to-DataFrame steps of the sales warehouse."""
