"""DataFrame-to-DataFrame steps of the panel build and its analyses."""
