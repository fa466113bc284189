"""DataFrame operators: decoding, enrichment, deduplication, dimensions, loading and audits."""
