"""DataFrame-to-DataFrame operators: decoding, transfer reports, channel analysis, quality checks."""
