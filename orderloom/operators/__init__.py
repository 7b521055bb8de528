"""DataFrame-to-DataFrame transformations that reference no storage paths and publish no output."""
