"""Test article ingestion and the metadata CSV. Files are synthetic, some deliberately malformed."""

import json
from pathlib import Path

import pytest

from broadsheet.plans import ingestion
from broadsheet.sources import article_files
from broadsheet.sources.metadata_csv import read_metadata, write_metadata_csv
from broadsheet.sources.storage import VersionedOutput, VersionedTable
from broadsheet.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_sorted_rows


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "articles"
    folder.mkdir()
    pairs = [
        ("id", "x"),
        ("title", "Utkast"),
        ("body", ["…"]),
        ("title", 'Sa "nei", gikk'),
    ]
    fields = [{"field": field, "value": value} for field, value in pairs]
    (folder / "_good one.json").write_text(json.dumps({"fields": fields}, indent=2))
    (folder / "cut, æ.json").write_text('{"fields": [')
    (folder / "empty.json").touch()
    (folder / ".b.json").write_text("{}")
    return str(folder)


def read_csv_text(spark, path):
    files = sorted(Path(VersionedOutput(spark, path).current().path).glob("*.csv"))
    return "".join(text for text in map(Path.read_text, files) if text.count("\n") > 1)


def test_export_writes_csv_and_quarantines_unreadable_files(spark, delivery, tmp_path):
    result = ingestion.export_metadata(spark, delivery, f"{tmp_path}/out")

    assert collect_sorted_rows(result) == [("x", None, 'Sa "nei", gikk', None)]
    text = read_csv_text(spark, f"{tmp_path}/out/metadata")
    assert text == 'id,keywords,title,createtime\nx,,"Sa ""nei"", gikk",\n'
    rejects = VersionedTable(spark, f"{tmp_path}/out/rejected_files").read()
    assert collect_sorted_rows(rejects) == [
        (".b.json", "no_fields"),
        ("cut, æ.json", "not_an_object"),
        ("empty.json", "not_an_object"),
    ]


def test_quoted_export_overwrites_previous_export(spark, delivery, tmp_path):
    ingestion.export_metadata(spark, delivery, f"{tmp_path}/out")
    result = ingestion.export_metadata(spark, delivery, f"{tmp_path}/out", quoted=True)

    assert collect_sorted_rows(result) == [("x", "", "Utkast", "")]
    text = read_csv_text(spark, f"{tmp_path}/out/metadata")
    assert text == '"id","keywords","title","createtime"\n"x","","Utkast",""\n'


def test_export_without_output_writes_nothing(spark, delivery, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    assert ingestion.export_metadata(spark, delivery).count() == 1
    assert set(tmp_path.rglob("*")) == paths_before


def test_status_distinguishes_malformed_json_from_schema_mismatch(spark):
    expected_statuses = {
        '{"fields": []}': "ok",
        '{"fields": [{"field": "id"}], "more": 1}\n': "ok",
        '{"fields": 5, "fields": []}': "ok",
        '{"fields": "[]"}': "no_fields",
        '{"fields": {"field": "id", "value": "x"}}': "no_fields",
        '{"fields": {"a": 1, "a": 2}}': "no_fields",
        '{"fields": [null]}': "no_fields",
        '{"Fields": []}': "no_fields",
        '{"fields": []} {}': "not_an_object",
        '[{"fields": []}]': "not_an_object",
    }
    files = make_df(
        spark, [(text, text) for text in expected_statuses], SCHEMAS["article_files"]
    )
    parsed = article_files.parse_article_files(files)
    assert dict(collect_sorted_rows(parsed, "file_name", "status")) == expected_statuses


@pytest.mark.parametrize("quote_all", [False, True])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, quote_all):
    values = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        "\0",
        "\ufeff",
    ]
    values += [",", "😀", "null", "id", "x" * 100_000, None]
    records = make_df(
        spark, [(a, b, a, b) for a in values for b in values], SCHEMAS["article_meta"]
    )
    write_metadata_csv(records, str(tmp_path), quote_all)
    assert collect_sorted_rows(
        read_metadata(spark, str(tmp_path))
    ) == collect_sorted_rows(records)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_reads_plain_csv_file(spark, tmp_path, end):
    path = tmp_path / "meta.csv"
    path.write_text(f'id,keywords,title,createtime{end}a,"x,y","two\nlines",{end}')
    assert collect_sorted_rows(read_metadata(spark, str(path))) == [
        ("a", "x,y", "two\nlines", None)
    ]
