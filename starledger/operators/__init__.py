"""DataFrame-to-DataFrame transformations that perform no I/O of their own."""
