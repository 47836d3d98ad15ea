SELECT * FROM (VALUES
    ('delivered', 'delivered'), ('complete', 'delivered'),
    ('cancelled', 'cancelled'), ('canceled', 'cancelled'),
    ('pending', 'pending'), ('in progress', 'pending'), ('processing', 'pending')
) AS words(word, meaning)
