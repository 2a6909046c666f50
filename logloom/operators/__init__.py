"""DataFrame building blocks: parsing, summaries, reports, rankings, sessions and graphs."""
