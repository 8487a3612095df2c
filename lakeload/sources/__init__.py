"""Raw inputs: line tables, customer-management XML actions, CSV records, raw ingest."""
