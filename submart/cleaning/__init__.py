"""Cast and deduplicate raw data into tables with one row per customer, subscription and payment attempt."""
