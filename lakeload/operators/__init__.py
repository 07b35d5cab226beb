"""DataFrame transformations shared by jobs, checks and models."""
