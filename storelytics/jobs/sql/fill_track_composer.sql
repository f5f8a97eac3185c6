SELECT * REPLACE (coalesce(composer, 'Unknown') AS composer) FROM track
