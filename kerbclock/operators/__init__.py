"""DataFrame-to-DataFrame transformations that do not read or publish tables."""
