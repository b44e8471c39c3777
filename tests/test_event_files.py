"""Test click event ingestion. All lines are synthetic, some deliberately malformed."""

import json
from datetime import datetime

from broadsheet.plans import ingestion
from broadsheet.sources import event_files, folders
from broadsheet.sources.event_files import Attribute
from broadsheet.sources.event_log import list_daily_files, open_event_log
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_sorted_rows

VALID_FIELDS = '"eventId": 1, "userId": "u", "time": 5'
EXPECTED_REJECT_REASONS = {
    f"{{{VALID_FIELDS}}}": None,
    f' \t{{{VALID_FIELDS}, "extra": [{{}}], "activeTime": 1e2}} ': None,
    f'{{"eventId": "x", {VALID_FIELDS}, "activeTime": null}}': None,
    '{"eventId": -9223372036854775808, "userId": 7, "time": 9999999999}': None,
    " \t ": "blank",
    f"[{{{VALID_FIELDS}}}]": "not_an_object",
    f"{{{VALID_FIELDS}}}{{{VALID_FIELDS}}}": "not_an_object",
    f"{{{VALID_FIELDS}}},{{{VALID_FIELDS}}}": "not_an_object",
    f"{{{VALID_FIELDS}}}]}}": "not_an_object",
    f"{{{VALID_FIELDS},}}": "not_an_object",
    f'{{{VALID_FIELDS}, "activeTime": NaN}}': "not_an_object",
    f'{{{VALID_FIELDS}, "title": "bad \\x escape"}}': "not_an_object",
    f'{{"title": "open\t, {VALID_FIELDS}}}': "not_an_object",
    f"{{{VALID_FIELDS}}}".replace('"', "'"): "not_an_object",
    "{}": "bad_event_id",
    '{"EventId": 1, "userId": "u", "time": 5}': "bad_event_id",
    f'{{{VALID_FIELDS}, "eventId": 1e0}}': "bad_event_id",
    f'{{{VALID_FIELDS}, "userId": null}}': "no_user",
    f'{{{VALID_FIELDS}, "time": 5.0}}': "bad_time",
    f'{{{VALID_FIELDS}, "time": 10000000000}}': "bad_time",
    f'{{{VALID_FIELDS}, "activeTime": true}}': "bad_active_time",
}


def parse(spark, lines):
    rows = [("day", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return event_files.parse_event_lines(make_df(spark, rows, SCHEMAS["event_lines"]))


def test_each_line_gets_first_matching_reject_reason(spark):
    assert (
        dict(
            collect_sorted_rows(
                parse(spark, EXPECTED_REJECT_REASONS), "raw_line", "reason"
            )
        )
        == EXPECTED_REJECT_REASONS
    )


def test_string_columns_serialize_non_string_values_as_compact_json(spark):
    title = '{"z": [1, 2.5], "a": "\\u00e6"}'
    line = f'{{{VALID_FIELDS}, "title": {title}, "url": true, "category": " \\n"}}'
    values = collect_sorted_rows(
        parse(spark, [line]), "title", "url", "category", "doc_id"
    )
    assert values == [('{"z":[1,2.5],"a":"æ"}', "true", " \n", None)]


def test_line_numbers_are_preserved_when_files_are_read_in_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "BLOCK_BYTES", 700)
    files = {"a day+1.jsonl": ["x" * (n % 40) for n in range(300)], "b": ["", "last"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    ]

    assert (
        collect_sorted_rows(event_files.read_event_lines(spark, str(tmp_path)))
        == expected
    )
    listing = list_daily_files(spark, str(tmp_path))
    assert collect_sorted_rows(listing, "file_name") == [(name,) for name in files]
    last_file = listing.filter("file_name = 'b'")
    assert (
        collect_sorted_rows(
            event_files.read_event_lines(spark, str(tmp_path), last_file)
        )
        == expected[-2:]
    )


def test_load_events_writes_events_rejects_and_counts(spark, tmp_path):
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    folder.mkdir()
    # The last second before DST starts, the first second of DST, and the maximum valid timestamp.
    visits = [(1490489999, 70), (1490490000, "deep"), (9999999999, None)]
    events = [
        {"eventId": n, "userId": "u", "time": time, "scrollDepth": depth}
        for n, (time, depth) in enumerate(visits)
    ]
    (folder / "1").write_text("\n".join(map(json.dumps, events[:2])) + "\n")
    (folder / "2").write_text("oops\r\n" + json.dumps(events[2]))

    extra_attributes = [Attribute("scrollDepth", "depth", "INT")]
    loaded = ingestion.load_events(spark, str(folder), output, extra_attributes)

    assert collect_sorted_rows(
        loaded, "file_name", "line_no", "local_time", "depth"
    ) == [
        ("1", 1, datetime(2017, 3, 26, 1, 59, 59), 70),
        ("1", 2, datetime(2017, 3, 26, 3, 0, 0), None),
        ("2", 2, datetime(2286, 11, 20, 18, 46, 39), None),
    ]
    rejects = VersionedTable(spark, f"{output}/rejected_lines").read()
    assert collect_sorted_rows(rejects) == [("2", 1, "not_an_object", "oops")]
    counts = VersionedTable(spark, f"{output}/file_counts").read()
    assert collect_sorted_rows(counts) == [
        ("1", False, 2),
        ("2", False, 1),
        (None, True, 3),
    ]
    first_file = make_df(spark, [("1",)], "file_name STRING")
    assert (
        open_event_log(spark, f"{output}/events", files=first_file).events.count() == 2
    )


def test_undeclared_attributes_avoid_column_name_collisions():
    names = ["Title", "device", "Device", "seq", "time", "user_id"]
    columns = [
        attribute.column for attribute in event_files.build_undeclared_attributes(names)
    ]
    assert columns == ["Title_", "device", "Device_", "seq_", "user_id_"]


def test_combine_batches_handles_wide_schemas(spark, tmp_path):
    (tmp_path / "in").mkdir()
    extra_fields = "".join(f', "k{n}": {n}' for n in range(2001))
    (tmp_path / "in" / "1").write_text(
        f'{{{VALID_FIELDS}{extra_fields}}}\n{{{VALID_FIELDS}, "k0": null, "K0": "x"}}'
    )
    (tmp_path / "in" / "2").write_text(f"{{{VALID_FIELDS}}}")
    coverage = collect_sorted_rows(
        ingestion.combine_batches(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    )

    assert len(coverage) == 2 * 2005
    assert {("1", "k0", 2, 1), ("1", "time", 2, 2), ("2", "k2000", 1, 0)} <= set(
        coverage
    )
    combined = VersionedTable(spark, f"{tmp_path}/out/events").read()
    assert collect_sorted_rows(combined, "k2000", "K0") == [
        ("2000", None),
        (None, "x"),
        (None, None),
    ]


def test_loads_files_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("day", "_20170401", ".20170402", "_SUCCESS"):
        (tmp_path / "in" / name).write_text(f"{{{VALID_FIELDS}}}")
    loaded = ingestion.load_events(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_rows(loaded, "file_name") == [
        (".20170402",),
        ("_20170401",),
        ("day",),
    ]
