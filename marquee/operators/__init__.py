"""DataFrame operators: analyses, aggregates, reports, layouts, samples and
recommendations."""
