"""Models that help to choose search terms, domains to label and links to scrape."""
