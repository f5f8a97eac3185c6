"""Test store loading and table storage in Parquet and CSV."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storelytics import SchemaError, Store, StoredTable
from storelytics.jobs.albums import album_catalog
from storelytics.jobs.cleaning import load_store
from storelytics.plans.links import join_parent
from storelytics.reports.markets import revenue_by_country
from storelytics.reports.products import top_tracks
from storelytics.sources import tables
from storelytics.sources.arrivals import IncrementalSource
from storelytics.sources.files import SharedPath
from storelytics.sources.ranges import build_range_predicate
from storelytics.sources.schemas import INVOICE_CUSTOMER, RELEASE_YEAR, STORE_TABLES
from storelytics.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from storelytics.sources.spreadsheet import ExportFolder
from tests.stores import add_file
from tests.support import (
    collect_multiset,
    collect_rows,
    rows_scanned,
    session_settings,
    without_broadcasts,
)


def create_store_with_genres(spark, folder: Path, **columns) -> Store:
    pq.write_table(pa.table(columns), folder / "genre.parquet")
    return Store.from_folder(spark, folder)


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="'store_customer' is missing"):
        load_store(spark, tmp_path)


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    message = "'genre': column 'genre_id' is string, expected bigint; column 'name' is missing"
    with pytest.raises(SchemaError, match=message):
        create_store_with_genres(spark, tmp_path, genre_id=["1"]).check(["genre"])


def test_report_on_folder_raises_for_missing_column(spark, tmp_path):
    folder = tmp_path / "a 100% odd name"
    folder.mkdir()
    pq.write_table(pa.table({"invoice_id": [1]}), folder / "invoice.parquet")
    with pytest.raises(SchemaError, match="column 'total' is missing"):
        revenue_by_country(spark, folder)


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    columns = {"note": ["x"], "name": ["Rock"], "genre_id": pa.array([1], pa.int32())}
    store = create_store_with_genres(spark, tmp_path, **columns)
    store.check(["genre"])
    assert store["genre"].schema == STORE_TABLES["genre"]
    assert collect_rows(store["genre"]) == [(1, "Rock")]


def test_loaded_tables_are_queryable_by_name(spark, by_hand):
    load_store(spark, by_hand)
    assert (
        spark.sql("SELECT * FROM invoice JOIN invoice_line USING (invoice_id)").count()
        == 9
    )


def test_reports_run_on_catalog_tables_and_dataframes(spark, by_hand):
    file_store = Store.from_folder(spark, by_hand)
    dfs = {name: file_store[name] for name in STORE_TABLES}
    for name, df in dfs.items():
        df.createOrReplaceGlobalTempView(name)
    for store in (
        Store.from_catalog(spark, "global_temp"),
        Store.from_frames(spark, **dfs),
    ):
        for report in (top_tracks, album_catalog):
            assert collect_rows(report(spark, store)) == collect_rows(
                report(spark, by_hand)
            )


def test_album_catalog_handles_schema_evolution(spark, tmp_path):
    location = str(tmp_path / "album.parquet")
    old_df = spark.createDataFrame([(1, "Old", 1)], STORE_TABLES["album"])
    old_df.write.parquet(location)
    new_df = old_df.selectExpr(
        "2L AS album_id", "title", "artist_id", "1999 AS ReleaseYear"
    )
    new_df.write.mode("append").parquet(location)
    albums = sorted(collect_rows(album_catalog(spark, tmp_path)))
    assert albums == [(1, "Old", 1, None), (2, "Old", 1, 1999)]


def test_excerpt_samples_whole_files_from_large_table(spark, tmp_path, monkeypatch):
    for i in range(60):
        add_file(tmp_path, "invoice", [(2 * i, i), (2 * i + 1, i)])
    table_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("invoice.parquet/*")
    )
    monkeypatch.setattr("storelytics.sources.store.EXCERPT_BYTES", table_bytes // 3)
    excerpt_df, _ = Store.from_folder(spark, tmp_path).excerpt("invoice")
    rows_per_file = collect_multiset(excerpt_df.select("customer_id"))
    assert 2 < len(rows_per_file) < 45 and set(rows_per_file.values()) == {2}


def test_sampling_excerpt_detects_moderately_hot_key(spark, tmp_path, monkeypatch):
    for file_index in range(100):
        ids = range(2000 * file_index, 2000 * (file_index + 1))
        add_file(tmp_path, "invoice", [(n, 7 if n % 50 == 0 else n) for n in ids])
    add_file(tmp_path, "store_customer", [(7,)])
    table_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("invoice.parquet/*")
    )
    monkeypatch.setattr("storelytics.sources.store.EXCERPT_BYTES", table_bytes // 4)
    monkeypatch.setattr("storelytics.operators.skew.SAMPLE_BYTES", 0)
    monkeypatch.setattr(
        "storelytics.operators.skew.SAMPLE_BYTES_PER_PARTITION", table_bytes // 800
    )
    store = Store.from_folder(spark, tmp_path)
    fractions = []
    original_sample = type(store["invoice"]).sample

    def sample_spy(df, fraction, seed):
        fractions.append(fraction)
        return original_sample(df, fraction, seed=seed)

    monkeypatch.setattr(type(store["invoice"]), "sample", sample_spy)
    many_partitions = session_settings(spark, {"spark.sql.shuffle.partitions": "100"})
    with without_broadcasts(spark), many_partitions:
        join_parent(store, INVOICE_CUSTOMER, store["invoice"], store["store_customer"])
    # Sampling 1/8 of the table takes half of the excerpt. The hot key has two partitions of rows.
    assert fractions == [pytest.approx(0.5, rel=0.01)]
    assert store.derived[INVOICE_CUSTOMER] == {7: pytest.approx(16, abs=5)}


def test_range_predicate_prunes_sorted_table_despite_outlier_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ordered_by=["id"])
    for start in range(0, 2_000_000, 500_000):
        table.append(
            spark.range(500_000).selectExpr(f"{start} + id * 7919 % 500000 AS id")
        )
    outliers_df = spark.sql(
        f"VALUES (123456L), ({2**63 - 1}L), ({-(2**63)}L) AS extremes(id)"
    )
    batch_df = spark.range(1_999_000, 2_000_000).union(outliers_df)
    pruned_df = table.read().filter(build_range_predicate(batch_df, "id"))
    assert len(pruned_df.collect()) == 1001 and rows_scanned(pruned_df) <= 60_000
    assert table.read_matching(batch_df.filter("id % 2 = 0"), "id").count() == 501


def test_incremental_source_reads_only_new_and_modified_files(spark, tmp_path):
    source = tmp_path / "a 100% odd name"

    def read_new_rows() -> list[tuple]:
        incremental = IncrementalSource(
            Store.from_folder(spark, source), "genre", f"{tmp_path}/seen"
        )
        incremental.mark_seen()
        return collect_rows(incremental.rows)

    add_file(source, "genre", [(1, "Rock")])
    (first_file,) = source.glob("genre.parquet/*")
    assert (read_new_rows(), read_new_rows()) == ([(1, "Rock")], [])
    add_file(source, "genre", [(2, "Jazz")])
    assert read_new_rows() == [(2, "Jazz")]
    pq.write_table(pa.table({"genre_id": [1], "name": ["Hard rock"]}), first_file)
    assert read_new_rows() == [(1, "Hard rock")]


def test_release_deletes_only_scratch_tables(spark, by_hand):
    source_df = Store.from_folder(spark, by_hand)["genre"]
    scratch_df = materialize(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (source_df, scratch_df)
    ]
    release(source_df, scratch_df, None)
    assert [file.exists() for file in files] == [True, False]


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="other than an export"):
        ExportFolder(spark, tmp_path).replace(spark.range(1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def pairs(spark, rows):
    return spark.createDataFrame(rows, "key long, value string")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(pairs(spark, [(1, "old")]))
    failing_expr = "if(id = 98, raise_error('lost'), '') AS value"
    failing_df = spark.range(99).selectExpr("id AS key", failing_expr)
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_rows(StoredTable(spark, tmp_path).read()) == [(1, "old")]
    assert collect_rows(table.replace(pairs(spark, [(2, "new")])).read()) == [
        (2, "new")
    ]


@pytest.mark.parametrize("base_rows, is_rewritten", [(3, True), (30_000, False)])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, monkeypatch, base_rows, is_rewritten
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    rng, expected = random.Random(1), {key: [str(key)] for key in range(base_rows)}
    base_df = spark.range(base_rows, numPartitions=1).selectExpr(
        "id AS key", "string(id) AS value"
    )
    (first_folder,) = StoredTable(spark, tmp_path).replace(base_df).current_folders
    for step in range(8):
        values = [f"{step}a", f"{step}b"]
        updates = {key: values[: rng.randint(1, 2)] for key in rng.sample(range(5), 2)}
        expected |= updates
        updates_df = pairs(
            spark, [(key, value) for key in updates for value in updates[key]]
        )
        StoredTable(spark, tmp_path).upsert(updates_df, "key", step=step)
        table = StoredTable(spark, tmp_path)
        assert table.notes == {"step": step} and len(table.current_folders) <= 3
        assert collect_multiset(table.read()) == Counter(
            (k, v) for k in expected for v in expected[k]
        )
    assert (first_folder not in table.current_folders) == is_rewritten


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    for i in range(9):
        table = StoredTable(spark, tmp_path).append(spark.range(i, i + 1))
        assert len(table.current_folders) == 1 + i.bit_count()
        assert sorted(collect_rows(table.read())) == [(n,) for n in range(i + 1)]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    StoredTable(spark, tmp_path).replace(spark.range(1))
    table = StoredTable(spark, tmp_path)
    for _ in range(4):
        table.replace(spark.range(1))
    remaining_versions = sorted(folder.name[:7] for folder in tmp_path.glob("v*"))
    assert remaining_versions == ["v000001", "v000004", "v000005"]


def test_add_column_does_not_rewrite_data(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(pairs(spark, [(1, "a")]))
    files = table.read().inputFiles()
    evolved_df = table.add_column(RELEASE_YEAR).add_column(RELEASE_YEAR).read()
    assert (
        collect_rows(evolved_df) == [(1, "a", None)]
        and evolved_df.inputFiles() == files
    )


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.replace(pairs(spark, [(1, "first")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs(spark, [(1, "second")]))
    assert collect_rows(StoredTable(spark, tmp_path).read()) == [(1, "first")]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
    rng = random.Random(7)
    chars = ["a", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "\0", "﻿", "é", "🎵"]
    texts = [None, "", "null", "a", "x" * 100_000]
    texts += ["".join(rng.choices(chars, k=rng.randint(1, 4))) for _ in range(3000)]
    timestamps = [None, datetime(2024, 3, 10, 2, 30, 0, 123_456), datetime(1000, 1, 1)]
    amounts = [None, Decimal("0.00"), Decimal("-1234567890123456789012.34")]
    rows = [
        (text, rng.choice(timestamps), rng.choice(amounts), rng.choice(texts))
        for text in texts
    ]
    rows += [(None,) * 4, ("", None, None, "")]
    df = spark.createDataFrame(
        rows, "a string, b timestamp_ntz, c decimal(24,2), d string"
    )
    assert collect_multiset(
        ExportFolder(spark, tmp_path).replace(df).read()
    ) == Counter(rows)


def test_scratch_scope_releases_tables_unless_retained(spark):
    with scratch_scope() as retain:
        with scratch_scope() as retain_inner:
            temp_df = materialize(spark.range(1))
            inner_df = retain_inner(materialize(spark.range(2)))
        retained_df = retain(materialize(inner_df))
    files_exist = [
        SharedPath(spark, df.inputFiles()[0]).exists()
        for df in (temp_df, inner_df, retained_df)
    ]
    assert files_exist == [False, False, True]
