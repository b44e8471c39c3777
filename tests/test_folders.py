"""Test listing and reading input folders on the executors. All files are synthetic."""

import bz2
import codecs
import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from broadsheet.plans.deliveries import reconcile_deliveries, sync_deliveries
from broadsheet.sources import folders
from broadsheet.sources.filesystem import Folder
from broadsheet.sources.folders import InputFolder
from broadsheet.sources.storage import VersionedTable
from broadsheet.streaming.ingestion import follow_event_files
from tests.helpers import collect_sorted_rows, stop_before_completing, write_table

ARTICLE_JSON = '{"fields": [{"field": "id", "value": "a"}]}'


def make_click_line(event_id: int) -> str:
    return (
        json.dumps(
            {"eventId": event_id, "userId": "u", "documentId": "a", "time": event_id}
        )
        + "\n"
    )


def write_files(folder, files: dict) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_lists_and_reads_data_files_with_special_names(spark, tmp_path):
    files = {
        "_a": "1",
        ".b": "22",
        "empty": "",
        "x=1/_deep/c": "æ",
        "*[a]{b}: 100%25+?": "odd",
    }
    ignored_files = dict.fromkeys(
        ["_SUCCESS", ".c.crc", "d._COPYING_", "_temporary/0/e"], ""
    )
    folder = InputFolder(
        spark, write_files(tmp_path / "_in æ%20", files | ignored_files)
    )
    listing = folder.files()
    assert dict(collect_sorted_rows(listing)) == {
        name: len(text.encode()) for name, text in files.items()
    }
    assert dict(collect_sorted_rows(folder.read_whole(listing))) == files


def test_file_names_are_not_collected_on_driver(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.delattr(Folder, "names")
    count = 2 * folders.BATCH_ROWS + 1
    folder = InputFolder(
        spark, write_files(tmp_path, {f"{n % 2}/{n}": "x" for n in range(count)})
    )
    contents = folder.read_whole(folder.files())
    contents.explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" not in plan and "FileScan" not in plan
    file_partitions = contents.selectExpr("file_name", "spark_partition_id() AS task")
    num_files, num_tasks = file_partitions.selectExpr(
        "count(DISTINCT file_name)", "count(DISTINCT task)"
    ).first()
    assert num_files == count and num_tasks > 10


def test_folder_dataframes_are_not_broadcast_based_on_size_estimates(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    folder = InputFolder(spark, write_files(tmp_path, {"a": "x"}))
    listing = folder.files()
    large_df = spark.range(10**9).selectExpr("string(id) AS file_name")
    for df in (listing, folder.read_whole(listing), folder.read_lines(listing)):
        large_df.join(df, "file_name").explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_remote_filesystem_listing_matches_local_metadata(tmp_path):
    write_files(tmp_path / "in", {"_a": "1", "sub/b": "", "_SUCCESS": ""})
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    for prefix, sizes in {"": {"_a": 1, "sub": None}, "sub/": {"sub/b": 0}}.items():
        mtimes = [(tmp_path / "in" / name).stat().st_mtime_ns for name in sizes]
        expected = list(zip(sizes, sizes.values(), mtimes))
        assert sorted(folders._list_entries(remote_fs, "in", prefix)) == expected


def test_flat_folder_file_stats_are_read_on_all_cores(spark, tmp_path):
    write_files(tmp_path, {f"{n}.json": "x" * n for n in range(300)})
    expected_stats = [
        (p.name, p.stat().st_size, p.stat().st_mtime_ns) for p in tmp_path.iterdir()
    ]
    (tmp_path / "dangling").symlink_to(tmp_path / "nothing")
    listing = InputFolder(spark, str(tmp_path)).files(with_times=True)
    assert collect_sorted_rows(listing) == sorted(expected_stats)
    num_tasks = listing.selectExpr("spark_partition_id()").distinct().count()
    assert num_tasks == spark.sparkContext.defaultParallelism


def test_accepts_single_file_path_and_raises_on_missing_path(spark, tmp_path):
    folder = InputFolder(
        spark, f"{write_files(tmp_path, {'_a day': 'x', 'other': 'y'})}/_a day"
    )
    assert collect_sorted_rows(folder.read_lines(folder.files())) == [
        ("_a day", 1, "x")
    ]
    with pytest.raises(FileNotFoundError):
        InputFolder(spark, f"{tmp_path}/nothing")


def test_split_and_compressed_files_match_spark_text_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "BLOCK_BYTES", 64)
    data = (
        codecs.BOM_UTF8
        + b"first\r\n\nlone\rreturn\n"
        + b"long" * 60
        + "\næ \n\nend".encode()
    )
    files = {"plain": data, "a.gz": gzip.compress(data), "b.bz2": bz2.compress(data)}
    folder = InputFolder(
        spark, write_files(tmp_path, files | {"empty": "", "empty.gz": ""})
    )
    lines = [line for (line,) in spark.read.text(f"{tmp_path}/plain").collect()]
    expected = [
        (name, n, line)
        for name in sorted(files)
        for n, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(folder.read_lines(folder.files())) == expected


@settings(deadline=None)
@given(st.text("ab\r\n", max_size=30), st.integers(1, 9))
def test_lines_within_listed_size_are_read_once_for_any_block_size(
    tmp_path_factory, text, block_size
):
    path = tmp_path_factory.getbasetemp() / "growing"
    path.write_bytes(f"{text}written after the listing\n".encode())
    file_args = fs.LocalFileSystem(), str(path), len(text)
    blocks = (
        folders._read_line_batches(*file_args, start, start + block_size)
        for start in range(0, len(text), block_size)
    )
    actual = [line for block in blocks for lines in block for line in lines]
    assert actual == text.encode().splitlines()


@pytest.mark.parametrize("stopped_at", ["metadata", "manifest"])
def test_interrupted_sync_completes_before_new_files_are_loaded(
    spark, tmp_path, stopped_at
):
    clicks = write_files(
        tmp_path / "clicks", {"_1": make_click_line(1) + "\nbroken\n", "empty": ""}
    )
    articles = write_files(tmp_path / "articles", {".a": ARTICLE_JSON, "empty": ""})
    paths = clicks, articles, f"{tmp_path}/out"
    with stop_before_completing(stopped_at):
        sync_deliveries(spark, *paths)
    write_files(
        tmp_path, {"clicks/2": make_click_line(2) * 2, "articles/_1": ARTICLE_JSON}
    )

    assert collect_sorted_rows(sync_deliveries(spark, *paths)) == [
        ("articles", ".a", 1, len(ARTICLE_JSON), 1, 0),
        ("articles", "_1", 2, len(ARTICLE_JSON), 1, 0),
        ("articles", "empty", 1, 0, 0, 1),
        ("clicks", "2", 2, 2 * len(make_click_line(2)), 2, 0),
        ("clicks", "_1", 1, len(make_click_line(1)) + 8, 1, 2),
        ("clicks", "empty", 1, 0, 0, 0),
    ]
    expected_source_files = {
        "events": ["2", "2", "_1"],
        "rejected_lines": ["_1", "_1"],
        "metadata": [".a", "_1"],
        "rejected_files": ["empty"],
    }
    for table, names in expected_source_files.items():
        df = VersionedTable(spark, f"{tmp_path}/out/{table}").read()
        assert collect_sorted_rows(df, "file_name") == [(name,) for name in names]


def test_sync_without_new_files_is_noop_and_reconcile_reports_changes(spark, tmp_path):
    clicks = write_files(
        tmp_path / "clicks", {"same": make_click_line(1), "grows": make_click_line(2)}
    )
    paths = (
        clicks,
        write_files(tmp_path / "articles", {"a": ARTICLE_JSON}),
        f"{tmp_path}/out",
    )
    sync_deliveries(spark, *paths)
    write_files(tmp_path, {"clicks/grows": make_click_line(2) * 2})
    paths_before = set((tmp_path / "out").rglob("*"))
    sync_deliveries(spark, *paths)
    assert set((tmp_path / "out").rglob("*")) == paths_before

    (tmp_path / "articles" / "a").rename(tmp_path / "articles" / "b")
    states = collect_sorted_rows(
        reconcile_deliveries(spark, *paths), "file_name", "state"
    )
    assert states == [("a", "gone"), ("b", "waiting"), ("grows", "resized")]
