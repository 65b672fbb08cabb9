-- Stored neighbour lists, unchanged after a replace-write round trip.
SELECT product_id, recs FROM product_recs
