SELECT * FROM (VALUES
    ('picked_up', 'picked_up'), ('pickup', 'picked_up'), ('collected', 'picked_up'),
    ('in_transit', 'in_transit'), ('on_the_way', 'in_transit'), ('shipped', 'in_transit'),
    ('delivered', 'delivered'), ('completed', 'delivered'),
    ('cancelled', 'cancelled'), ('canceled', 'cancelled')
) AS words(word, meaning)
