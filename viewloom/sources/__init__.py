"""Source feeds: schemas, the date-partitioned landing zone and line parsing."""
