"""Jobs that write: staging refresh, vault loads and table layout."""
