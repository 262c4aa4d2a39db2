"""DataFrame-to-DataFrame operators: vault loaders, lookups, checks and profiles."""
