"""DataFrame-to-DataFrame steps: parsing, classification, lookups, filters, loading."""
