"""Customer lifetime value on Spark: from raw invoice lines to valuations, segments and reports."""
