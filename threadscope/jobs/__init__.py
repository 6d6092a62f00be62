"""Multi-step jobs that update a store or write exports."""
