"""The market warehouse: raw feeds, staging, marts and the reports served from them."""
