-- The order of event statuses within one second.
SELECT * FROM (VALUES
    ('unknown', 1), ('picked_up', 2), ('in_transit', 3), ('delivered', 4), ('cancelled', 5)
) AS ranks(status, status_rank)
