-- The splits that make up train.
SELECT unnest(['fit', 'tune']) AS split
