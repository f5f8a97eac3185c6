"""Join tracks to their genre, album and artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from storelytics.plans.links import join_parent
from storelytics.session import estimated_bytes, fits_broadcast
from storelytics.sources.schemas import ALBUM_ARTIST, TRACK_ALBUM, TRACK_GENRE
from storelytics.sources.store import Store

SMALL_LOOKUP_BYTES = 1 << 20


def get_prefixed_table(store: Store, table: str) -> DataFrame:
    """Return a catalogue table with its `name` or `title` column prefixed by the table name."""
    return store[table].withColumnsRenamed(
        {column: f"{table}_{column}" for column in ("name", "title")}
    )


def genre_names(store: Store) -> DataFrame:
    """Return `genre_id` and `genre_name`, with a broadcast hint if the estimated size is small.

    A shuffle by genre would leave all but a few tasks idle.
    """
    genres = get_prefixed_table(store, "genre")
    return (
        broadcast(genres) if estimated_bytes(genres) <= SMALL_LOOKUP_BYTES else genres
    )


def albums_with_artist(store: Store) -> DataFrame:
    """Return albums that have a matching artist, with `album_title` and `artist_name`."""
    return join_parent(
        store,
        ALBUM_ARTIST,
        get_prefixed_table(store, "album"),
        get_prefixed_table(store, "artist"),
    )


def tracks_with_parents(store: Store, *parents: str) -> DataFrame:
    """Inner join tracks to the given parent tables: any of "genre", "album" and "artist".

    Each parent adds its id and its `genre_name`, `album_title` or `artist_name`; an artist implies
    an album. Each join drops unmatched tracks, so reports request only the parents they require.
    The catalogue is denormalized first so that sales need only a single join to it.
    """
    tracks = get_prefixed_table(store, "track")
    if "genre" in parents:
        tracks = join_parent(store, TRACK_GENRE, tracks, genre_names(store))
    if "artist" in parents:
        return join_parent(store, TRACK_ALBUM, tracks, albums_with_artist(store))
    if "album" in parents:
        return join_parent(
            store, TRACK_ALBUM, tracks, get_prefixed_table(store, "album")
        )
    return tracks


def track_ids(store: Store, *parents: str) -> DataFrame:
    """Return only the id columns of `tracks_with_parents`.

    The planner estimates a join's size as the product of its inputs, but this is at most four ids
    per track. It is broadcast if the track table's own ids are within the broadcast threshold.
    """

    def select_ids(tracks: DataFrame) -> DataFrame:
        return tracks.select([name for name in tracks.columns if name.endswith("_id")])

    joined_ids = select_ids(tracks_with_parents(store, *parents))
    return (
        broadcast(joined_ids)
        if parents and fits_broadcast(select_ids(store["track"]))
        else joined_ids
    )
