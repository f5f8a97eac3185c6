SELECT unnest([1, 2, 3, 4]) AS ordinal,
       unnest(['album_id', 'title', 'artist_id', 'ReleaseYear']) AS column_name,
       unnest(['bigint', 'string', 'bigint', 'int']) AS data_type,
       count(*) AS row_count,
       count(*) - unnest([count(album_id), count(title), count(artist_id), 0]) AS null_count
FROM album
