"""DataFrame-to-DataFrame operators: cleaning, enrichment, summaries, models, checks and history."""
