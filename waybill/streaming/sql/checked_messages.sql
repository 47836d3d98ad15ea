-- uses: checked_deliveries
-- The deliveries of the two topics that are landed.
FROM checked_deliveries WHERE topic <> 'tracker'
