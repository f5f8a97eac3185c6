"""Test that published tables are visible across sessions and changes touch only affected files."""

from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import expr, lit

from storelytics import Store
from storelytics.functions.text import FOLDED, strip_diacritics
from storelytics.jobs.publishing import (
    publish_store,
    publish_store_catalog,
    repair_store,
)
from storelytics.operators.frames import create_small_df
from storelytics.reports.products import market_track_sales, top_tracks
from storelytics.sources.catalog import Database, sql_equals, quote_literal
from storelytics.sources.files import SharedPath
from storelytics.sources.schemas import RELEASE_YEAR
from tests.support import (
    SimulatedCrash,
    assert_matches_definition,
    collect_multiset,
    written_plans,
)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, tmp_path.name, str(tmp_path / "it's hére"))


def read_in_new_session(database: Database, table: str):
    """Read a table from a new Spark session, independent of the one that wrote it."""
    return database.spark.newSession().table(f"{database.name}.{table}")


def files_of(database: Database, table: str) -> dict[Path, int]:
    uris = (
        read_in_new_session(database, table)
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    paths = [Path(unquote(urlparse(row.file_path).path)) for row in uris]
    return {path: path.stat().st_mtime_ns for path in paths}


def crash_on_move(move_number: int):
    allowed_moves = iter(range(1, move_number))
    original_move = SharedPath.move_to

    def move_or_crash(path: SharedPath, target: SharedPath) -> None:
        if not next(allowed_moves, 0):
            raise SimulatedCrash
        original_move(path, target)

    return mock.patch.object(SharedPath, "move_to", move_or_crash)


def test_rerun_after_crash_publishes_repaired_store(spark, messy, tmp_path):
    source_files = {
        file: file.read_bytes() for file in Path(messy).rglob("*.parquet/*")
    }
    with crash_on_move(1), pytest.raises(SimulatedCrash):
        publish_store_catalog(spark, messy, str(tmp_path), "rerun")
    first_run_files = set(tmp_path.rglob("*.parquet"))
    summary = publish_store_catalog(spark, messy, str(tmp_path), "rerun")
    assert_matches_definition(summary, "publish_store_catalog", messy)

    reader = spark.newSession()
    published = Store.from_catalog(reader, "rerun")
    assert_matches_definition(
        reader.table("rerun.market_track_sales"), "market_track_sales", messy
    )
    assert_matches_definition(reader.table("rerun.album"), "album_catalog", messy)
    assert_matches_definition(
        published["store_customer"], "fill_customer_defaults", messy
    )
    assert_matches_definition(published["track"], "fill_track_composer", messy)
    assert_matches_definition(top_tracks(reader, published), "top_tracks", messy)
    assert first_run_files < set(tmp_path.rglob("*.parquet"))
    assert source_files == {
        file: file.read_bytes() for file in Path(messy).rglob("*.parquet/*")
    }


def test_view_reflects_changes_and_unaffected_files_are_preserved(
    spark, by_hand, database
):
    store = Store.from_folder(spark, by_hand)
    publish_store(store, database, market="Peru")
    album_files = files_of(database, "album")
    track_files = files_of(database, "track")
    assert read_in_new_session(database, "market_track_sales").count() == 2

    assert repair_store(database) == {"store_customer": 5, "track": 2}
    repaired_files = files_of(database, "track")
    unchanged_files = repaired_files.items() & track_files.items()
    assert [file.parent.name for file, _ in unchanged_files] == ["delivered=complete"]
    for _ in range(2):
        database.add_column("album", RELEASE_YEAR)
        database.append_once("invoice_line", store["invoice_line"], load="again")
    assert repair_store(database) == {"store_customer": 0, "track": 0}
    assert (files_of(database, "album"), files_of(database, "track")) == (
        album_files,
        repaired_files,
    )
    assert read_in_new_session(database, "album").dtypes[3:] == [("ReleaseYear", "int")]
    assert read_in_new_session(database, "market_track_sales").count() == 4


@pytest.mark.parametrize("collation", [FOLDED, "UNICODE_CI_AI"])
def test_view_preserves_collation_across_sessions(spark, by_hand, database, collation):
    publish_store(
        Store.from_folder(spark, by_hand).collated(collation), database, market="PERÚ"
    )
    expected = collect_multiset(market_track_sales(spark, by_hand, market="Peru"))
    assert (
        expected
        and collect_multiset(read_in_new_session(database, "market_track_sales"))
        == expected
    )


def test_folded_equality_predicate_ignores_only_case_and_diacritics(spark):
    texts = [
        "USA",
        "usa",
        "ÚSÅ",
        "U\u0301sa",
        "USA ",
        "US",
        "",
        "\u0301",
        "Türkiye",
        "TÜRKİYE",
    ]
    texts += [
        "한국",
        "\u1112\u1161\u11ab국",
        "하국",
        "Κύπρος",
        "ΚΥΠΡΟΣ",
        "κυπροσ",
        "d'É{",
        "D'e{",
    ]
    values = ["USA", "", "türkiye", "한국", "Κύπρος", "d'e{"]
    places = create_small_df(
        spark, [(text,) for text in [*texts, None]], "place string"
    )
    conditions = [sql_equals("place", value, FOLDED) for value in values]
    keys = [strip_diacritics(value).lower() for value in values]
    for text, *matches in places.selectExpr("place", *conditions).collect():
        if text is None:
            assert matches == [None] * len(values)
        else:
            assert matches == [strip_diacritics(text).lower() == key for key in keys]


@pytest.mark.parametrize("partition_by", ["place", None])
def test_update_rewrites_only_matching_partitions(spark, database, partition_by):
    places = ["Peru", "a/b='c'%20", None, "Chad"]
    rows = [(n, n if n else None, places[n % 4]) for n in range(8)]
    stock = create_small_df(spark, rows, "id int, left int, place string")
    database.publish("stock", stock, partition_by)
    files_before = files_of(database, "stock")
    with written_plans() as plans:
        updated_count = database.update(
            "stock", {"left": expr("left * 10")}, expr("id IN (1, 2, 6)")
        )

    expected = [
        (n, left * 10 if n in (1, 2, 6) else left, place) for n, left, place in rows
    ]
    assert updated_count == 3 and collect_multiset(
        read_in_new_session(database, "stock")
    ) == dict.fromkeys(expected, 1)
    unchanged_partitions = {
        file.parent.name for file in files_before.keys() & files_of(database, "stock")
    }
    assert unchanged_partitions == (
        {"place=Peru", "place=Chad"} if partition_by else set()
    )
    assert ("PartitionFilters" in plans[0]) == bool(partition_by)
    with pytest.raises(ValueError, match="missing"):
        database.update("stock", {"missing": lit(1)}, lit(True))


def test_retry_completes_partial_append(spark, database):
    database.publish("numbers", spark.range(3))
    with crash_on_move(3), pytest.raises(SimulatedCrash):
        database.append_once("numbers", spark.range(8, numPartitions=4), load="more")
    assert read_in_new_session(database, "numbers").count() == 7
    database.append_once("numbers", spark.range(8, numPartitions=4), load="more")
    assert collect_multiset(read_in_new_session(database, "numbers")) == {
        (n,): 1 + (n < 3) for n in range(8)
    }


def test_publish_refuses_to_overwrite_table_it_does_not_own(spark, database):
    spark.range(2).write.saveAsTable(f"{database.name}.theirs", format="parquet")
    with pytest.raises(PermissionError):
        database.publish("theirs", spark.range(5))
    assert read_in_new_session(database, "theirs").count() == 2


def test_quote_literal_round_trips_special_characters(spark):
    text = "Côte d'Ivoire \\' ${spark.app.name}\n%_"
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text
