"""DataFrame transformations for data quality, sales, inventory, delivery and fleet reports."""
