"""Writing models and lake data: replaced tables, views, appends and partition upserts."""
