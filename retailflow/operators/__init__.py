"""DataFrame operators: deduplication, standardisation, repair, quality rules and relational helpers."""
