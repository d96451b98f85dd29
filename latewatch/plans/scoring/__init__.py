"""Jobs that score requests and order tables and build risk reports for buyers."""
