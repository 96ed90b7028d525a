"""DataFrame operators: cleaning, verdicts, quality metrics, profiling, upsert."""
