"""DataFrame-to-DataFrame operators of the loader, checks, loads and reports."""
