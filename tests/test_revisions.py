"""What the jobs that deduplicate, restate and version the store write, also after a stop."""

from datetime import datetime

import pytest

from storelytics import Store, StoredTable
from storelytics.definitions import load_sql_definitions
from storelytics.jobs.deduplication import dedupe_store
from storelytics.jobs.history import customer_history
from storelytics.jobs.restatement import REPORT_KEYS, report_restatement
from tests.stores import faulty_small_store, read_store, write_store
from tests.support import (
    collect_multiset,
    connect_duckdb,
    collect_rows,
    stopping_at_publication,
)

SALES_TABLES = ("store_customer", "invoice", "invoice_line")


def read_stored_table(spark, folder, name: str):
    return StoredTable(spark, f"{folder}/{name}").read()


def test_the_deduplicated_store_accounts_for_every_row(spark, messy, tmp_path):
    tables = faulty_small_store()
    output = tmp_path / "output"
    # One order, placed through two accounts of the same person.
    tables["invoice"] += [(20, 8, datetime(2024, 1, 1)), (21, 7, datetime(2024, 1, 1))]
    with stopping_at_publication(4):
        dedupe_store(spark, messy, str(output))
    result = collect_rows(
        dedupe_store(spark, write_store(tmp_path / "source", tables), str(output))
    )
    sent_twice = sorted(row for row in result if row[3] > 1)
    assert sent_twice == [(1, 1, 1, 2, 2, 5), (20, 6, 8, 2, 0, None)]

    removed = {
        name: collect_rows(read_stored_table(spark, output, f"quarantine/{name}"))
        for name in SALES_TABLES
    }
    assert {
        name: sorted((row[0], row[-1]) for row in removed[name]) for name in removed
    } == {
        "store_customer": [(7, "repeated_account"), (8, "repeated_account")],
        "invoice": [(8, "resent_order"), (21, "resent_order")],
        "invoice_line": [
            *[(10, "copied_line"), (10, "resent_order")],
            *[(11, "resent_order"), (15, "copied_line")],
        ],
    }
    source = read_store(tmp_path / "source")
    assert all(row[:-1] in source[name] for name in removed for row in removed[name])
    assert dict(
        collect_rows(read_stored_table(spark, output, "replacements/store_customer"))
    ) == {7: 6, 8: 6}
    assert dict(
        collect_rows(read_stored_table(spark, output, "replacements/invoice"))
    ) == {8: 1, 21: 20}

    dedupe_store(spark, output, str(tmp_path / "again"))
    once, twice = (
        Store.from_folder(spark, tmp_path / name) for name in ("output", "again")
    )
    assert all(
        collect_multiset(once[name]) == collect_multiset(twice[name])
        for name in SALES_TABLES
    )


def test_invoices_belong_to_the_version_in_force(spark, messy, tmp_path):
    def at(day: int, hour: int = 0) -> datetime:
        return datetime(2024, 1, day, hour)

    tables = {
        "store_customer": [(1, "Ann")],
        "customer_edit": [
            *[(1, 1, at(2), "Ann"), (2, 1, at(3, 5), "Lost"), (3, 1, at(3, 5), "Bea")],
            *[
                (4, 1, at(3, 9), "Ann"),
                (5, 1, at(8), "Ann"),
                (6, 2, at(5)),
                (7, 1, None, "Cy"),
            ],
        ],
        "invoice": [
            *[(1, 1, at(3, 4)), (2, 1, at(3, 5)), (3, 1, at(9)), (4, 1, None)],
            *[(5, 2, at(4)), (6, 2, at(5)), (7, None, at(5))],
        ],
    }
    output = tmp_path / "output"
    with stopping_at_publication(2):
        customer_history(spark, messy, str(output))
    history = customer_history(
        spark, write_store(tmp_path / "source", tables), str(output)
    )
    assert sorted((*row[:5], row[-2]) for row in collect_rows(history)) == [
        (1, 1, None, at(3, 5), "Ann", 1),
        (1, 2, at(3, 5), at(3, 9), "Bea", 1),
        (1, 3, at(3, 9), None, "Ann", 1),
        (2, 1, at(5), None, None, 1),
    ]
    credited = sorted(
        collect_rows(
            read_stored_table(spark, output, "invoices").select("invoice_id", "version")
        )
    )
    assert [version for _, version in credited] == [1, 2, 3, None, None, 1, None]
    assert [
        row[0] for row in collect_rows(read_stored_table(spark, output, "quarantine"))
    ] == [7]


@pytest.mark.parametrize("store", ["messy", "by_hand", "empty"])
def test_the_restatement_is_the_difference_of_both_stores(
    spark, request, tmp_path, store
):
    def by_sql(folder: str, name: str):
        return connect_duckdb(folder).sql(load_sql_definitions()[name]).to_arrow_table()

    source = request.getfixturevalue(store)
    output = tmp_path / "output"
    applied = {
        "invoice": "invoice_feed_upsert",
        "store_customer": "stream_customer_upsert",
    }
    tables = {name: collect_rows(by_sql(source, job)) for name, job in applied.items()}
    restated = write_store(tmp_path / "restated", read_store(source) | tables)

    with stopping_at_publication(3):
        report_restatement(spark, request.getfixturevalue("sample"), str(output))
    account = {
        row[0]: row[1:]
        for row in collect_rows(report_restatement(spark, source, str(output)))
    }
    assert len(account) == 7
    for report, key in REPORT_KEYS.items():
        name = report.__name__
        old, new = (by_sql(folder, name) for folder in (source, restated))
        assert collect_multiset(
            read_stored_table(spark, output, f"reports/{name}")
        ) == collect_multiset(new)
        old, new = (
            dict(zip(collect_rows(rows.select(key)), collect_rows(rows)))
            for rows in (old, new)
        )
        same = len(old.items() & new.items())
        both = len(old.keys() & new.keys())
        assert account[name] == (len(new) - both, len(old) - both, both - same, same)
        assert read_stored_table(spark, output, f"changes/{name}").count() == sum(
            account[name][:3]
        )
    assert any(any(counts[:3]) for counts in account.values()) == (store == "messy")
