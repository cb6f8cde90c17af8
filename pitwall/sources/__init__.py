"""Reading and landing the raw feeds: responses, lap pages, lookups, load requests."""
