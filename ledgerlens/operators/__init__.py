"""DataFrame operators: extracts, versions, features, ledger and app-event
analyses, quality checks, flattening, sketches, graphs and models."""
