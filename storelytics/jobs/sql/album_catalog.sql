SELECT album_id, title, artist_id, NULL::INT AS ReleaseYear FROM album
