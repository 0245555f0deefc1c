"""DataFrame-to-DataFrame operators: parsing, delays, enrichment, reports, audits."""
