"""Compare collated results with the SQL definitions run on case- and accent-folded tables."""

import calendar
import random
import re
import unicodedata
from collections import Counter
from functools import partial

import pytest

from storelytics import Store, StoredTable
from storelytics.cli import main
from storelytics.definitions import discover_queries, load_sql_definitions
from storelytics.jobs.analysis import (
    COLLATION_SUMMARY,
    REPORTS,
    collated_store_analysis,
)
from storelytics.operators.frames import run_concurrently
from storelytics.reports.affinity import album_affinity, genre_affinity
from storelytics.reports.markets import customers_by_country
from storelytics.reports.retention import LONG_TERM, NEW
from tests.stores import Tables, small_store, random_dirty_store, write_store
from tests.support import (
    collect_multiset,
    connect_duckdb,
    collect_rows,
    without_broadcasts,
)

OTHER_REPORTS = [
    "catalog_sell_through",
    "churned_customer_traits",
    "dashboard_cube",
    "genre_market_comparison",
    "genre_yearly_trend",
    "global_genre_sales",
    "high_spender_countries",
    "monthly_revenue_trend",
    "revenue_bridge",
    "top_artist_genres",
]


def folded(row: tuple) -> tuple:
    def fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()

    return tuple(fold(value) if isinstance(value, str) else value for value in row)


@pytest.fixture(scope="module")
def tables() -> Tables:
    """Build a dirty store with synthetic names whose binary and folded sort orders differ."""
    rng = random.Random(5)
    names = ["Zed", "zéd", "ábel", "ABEL", "Abel ", "Émile", "ÉMILE"]
    names += ["øl", "ol", "ΟΔΟΣ", "οδός", "한"]
    tables = random_dirty_store(seed=5, customers=60)
    for table in ("genre", "album", "artist"):
        tables[table] = [
            (n, name and rng.choice(names), *rest) for n, name, *rest in tables[table]
        ]
    return tables


@pytest.fixture(scope="module")
def expected(tables, tmp_path_factory):
    folded_tables = {name: list(map(folded, rows)) for name, rows in tables.items()}
    connection = connect_duckdb(
        write_store(tmp_path_factory.mktemp("folded"), folded_tables)
    )
    statements = {
        name: sql.replace("'USA'", "'usa'")
        for name, sql in load_sql_definitions().items()
    }
    return lambda name: connection.sql(statements[name]).to_arrow_table()


@pytest.fixture(scope="module")
def analysis(spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("collated")
    summary = collated_store_analysis(
        spark, write_store(folder, tables), str(folder / "output")
    )
    return summary, folder


@pytest.mark.parametrize("name", [report.__name__ for report in REPORTS])
def test_written_report_applies_collation_and_preserves_source_spellings(
    spark, tables, analysis, expected, name
):
    rows = collect_rows(
        StoredTable(spark, analysis[1] / "output/reports" / name).read()
    )
    assert Counter(map(folded, rows)) == Counter(
        map(folded, collect_rows(expected(name)))
    )
    source_values = {
        value for table in tables.values() for row in table for value in row
    }
    output_strings = {value for row in rows for value in row if isinstance(value, str)}
    assert output_strings <= source_values | {*calendar.month_name, LONG_TERM, NEW}


def test_summary_contains_rows_from_nine_reports(analysis, expected):
    expected_rows = Counter()
    for report, metric in COLLATION_SUMMARY.items():
        table = expected(report.__name__)
        string_columns = [
            field.name for field in table.schema if field.type == "string"
        ]
        for row in table.to_pylist():
            labels = [row[column] for column in string_columns] + [None] * (
                3 - len(string_columns)
            )
            expected_rows[report.__name__, *labels, row[metric]] += 1
    assert (
        collect_multiset(analysis[0]) == expected_rows
        and len({row[0] for row in expected_rows}) == 9
    )


def test_collation_applies_to_other_reports_and_sort_order(spark, analysis, expected):
    store = Store.from_folder(spark, analysis[1]).collated()
    names = [*OTHER_REPORTS, "revenue_by_city", "top_genres_abroad", "artist_affinity"]

    def run_report(name: str) -> list[tuple]:
        return list(map(folded, collect_rows(discover_queries()[name](spark, store))))

    with without_broadcasts(spark):
        results = run_concurrently(spark, [partial(run_report, name) for name in names])
    for name, rows in zip(names, results):
        collection_type = (
            list
            if re.search("^ORDER BY", load_sql_definitions()[name], re.MULTILINE)
            else Counter
        )
        assert collection_type(rows) == collection_type(
            collect_rows(expected(name))
        ), name


def test_pair_ties_among_many_names_are_broken_by_folded_order(spark, tmp_path):
    titles = ["á", "A", "b", "Ç", *[f"Z{n}" for n in range(40)]]
    tables = small_store() | {
        "album": list(enumerate(titles)),
        "track": [(n, None, n) for n in range(len(titles))],
        "invoice_line": [(n, 1, n) for n in range(len(titles))],
    }
    store = Store.from_folder(spark, write_store(tmp_path, tables)).collated()
    assert collect_rows(album_affinity(spark, store)) == [
        ("A", "b", 1),
        ("A", "Ç", 1),
        ("A", "Z0", 1),
    ]


@pytest.mark.parametrize(
    "collation, countries, pair",
    [
        ("folded", [("usa", 4), ("USA ", 1)], ("Öl", "zz")),
        ("UNICODE_CI_AI", [("usa", 4), ("USA ", 1)], ("Öl", "zz")),
        ("sv_CI", [("usa", 3), ("ÚSA", 1), ("USA ", 1)], ("zz", "Öl")),
        ("UTF8_LCASE_RTRIM", [("usa", 4), ("ÚSA", 1)], ("zz", "Öl")),
    ],
)
def test_grouping_and_ordering_follow_selected_collation(
    spark, tmp_path, collation, countries, pair
):
    spellings = ["usa", "USA", "usa", "ÚSA", "USA "]
    tables = small_store() | {
        "store_customer": [
            (n, None, None, country) for n, country in enumerate(spellings, start=1)
        ],
        "genre": [(1, "Öl"), (2, "zz")],
    }
    store = (
        Store.from_folder(spark, write_store(tmp_path, tables))
        .collated(collation)
        .replacing()
    )
    assert collect_rows(customers_by_country(spark, store)) == countries
    assert collect_rows(genre_affinity(spark, store)) == [(*pair, 2)]


def test_cli_accepts_collation_option(spark, by_hand, capsys):
    main(["top_artists", by_hand, "--market", "PERÚ", "--collation", "UNICODE_CI_AI"])
    assert "Ash" in capsys.readouterr().out
