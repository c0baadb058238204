"""DataFrame -> DataFrame operators over purchases, trades and their lookups."""
