"""DataFrame operators: cleaning, quality checks, loading, summaries and reports."""
