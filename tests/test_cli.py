"""Test the command-line interface."""

import pytest

from storelytics import StoredTable
from storelytics.cli import main
from storelytics.sources.spreadsheet import ExportFolder
from tests.support import assert_matches_definition, collect_rows


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "store_analysis_run" in capsys.readouterr().out


def test_prints_report_with_given_parameters(spark, by_hand, capsys):
    main(["top_artists", by_hand, "--market", "Peru", "--k", "2"])
    stdout = capsys.readouterr().out
    assert stdout.index("Ash") < stdout.index("Birch")


def test_saves_report(spark, by_hand, tmp_path):
    main(["churn_rate", by_hand, "--save", str(tmp_path), "--format", "csv"])
    assert collect_rows(ExportFolder(spark, tmp_path).read()) == [(5, 2, 40)]


def test_stream_writes_to_output_path(spark, by_hand, tmp_path):
    main(
        [
            "stream_buying_spells",
            by_hand,
            "--output",
            str(tmp_path),
            "--batch-bytes",
            "1",
        ]
    )
    spells = StoredTable(spark, tmp_path / "spells").read()
    assert_matches_definition(spells, "stream_buying_spells", by_hand)


@pytest.mark.parametrize("query", ["revenue_by_city", "stream_daily_revenue"])
def test_missing_table_exits_with_error_message(spark, tmp_path, capsys, query):
    with pytest.raises(SystemExit):
        main([query, str(tmp_path)])
    assert "table 'invoice' is missing" in capsys.readouterr().err
