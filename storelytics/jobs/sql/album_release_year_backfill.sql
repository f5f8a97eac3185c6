SELECT album_id, title, artist_id,
       (SELECT release_year FROM album_release
        WHERE album_release.album_id = album.album_id AND release_year BETWEEN 1000 AND 9999
        ORDER BY reported_at DESC NULLS LAST, release_year LIMIT 1) AS ReleaseYear
FROM album
