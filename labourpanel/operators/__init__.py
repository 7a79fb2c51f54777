"""DataFrame transformations that work on any number of areas, industries and years."""
