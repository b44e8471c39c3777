"""Tests for the predefined corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from broadsheet.llm import byte_bpe, queries, queries_sql
from broadsheet.llm.bin_completion import pack_best_fit
from tests.helpers import make_arrow_table, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "benchmark": "item_id LONG, text STRING",
}


def write_corpus(data_dir, docs, labels, benchmark=()):
    for name, rows in zip(SCHEMAS, (docs, labels, benchmark)):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement, **tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def encode_texts(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_TOKENIZER_FILE)
    encode = Tokenizer.from_file(path).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 0] for text in texts]


def unpack_token_ids(sequences_df):
    """Reassemble each document's token IDs from its pieces in the packed sequences."""
    pieces, ids_by_doc = [], defaultdict(list)
    for row in sequences_df.collect():
        assert 0 < len(row.ids) <= 4 * 2048
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        pieces += zip(row.pieces, row.doc_ids, parts)
    for _, doc_id, part in sorted(pieces, key=lambda piece: piece[0]):
        ids_by_doc[doc_id] += part.tolist()
    return ids_by_doc


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS_SQL),
        (queries.repeated_spans, queries_sql.REPEATED_SPANS_SQL),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE_SQL),
        (queries.benchmark_matches, queries_sql.BENCHMARK_MATCHES_SQL),
    ],
    ids=["exact", "jaccard", "spans", "divergence", "search"],
)
def test_queries_match_reference_sql(spark, test_data, query, statement):
    data_dir = str(test_data / "sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, statement))


@pytest.mark.parametrize(
    ("query", "truth", "guess"),
    [
        (queries.languages, "lang", "lang_pred"),
        (queries.quality_scores, "quality", "predicted"),
        # A low-quality document can be labelled toxic even though none of its toxic words remain.
        (queries.toxicity_scores, "IF(toxic > quality, NULL, toxic)", "predicted"),
    ],
)
def test_per_class_recall_is_high_on_held_out_documents(
    spark, test_data, query, truth, guess
):
    data_dir = str(test_data / "sf0.1")
    statement = f"""
        SELECT avg(({truth} = {guess})::INT) AS recall
        FROM result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)
        WHERE held_out AND {truth} IS NOT NULL GROUP BY {truth}
    """
    recalls = run_sql(data_dir, statement, result=query(spark, data_dir))[
        "recall"
    ].to_pylist()
    assert len(recalls) > 1 and min(recalls) >= 0.95


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.repeated_spans,
        queries.jaccard_groups,
        queries.languages,
        queries.exact_duplicates,
        queries.bpe_round_trip,
        queries.packed_pieces,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.source_mix,
        queries.source_divergence,
        queries.benchmark_matches,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The low-quality texts are deliberately corrupted for the test.
    clean = {i: generate_text(i, 150) for i in range(40)}
    low_quality = {i: generate_text(i, 150).replace(" ", "### ") for i in range(40, 50)}
    passage = generate_text("passage", 60)
    duplicates = {
        50: clean[0].capitalize(),
        51: replace_random_words(clean[1], 0, 1),
        52: f"{generate_text(52, 90)}A{passage}",
        53: f"{passage}B{generate_text(53, 90)}",
    }
    texts = clean | low_quality | duplicates
    data_dir = write_corpus(
        tmp_path, texts.items(), [(i, int(i in clean)) for i in range(45)]
    )
    docs_df = queries.read_corpus_table(spark, data_dir)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (low_quality, [0], [51], [])
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        assert spark.read.parquet(f"{data_dir}/{name}").schema == docs_df.schema
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert collect_sorted_rows(docs_df, "doc_id") == [(doc_id,) for doc_id in texts]
    texts |= {52: f"{generate_text(52, 90)}A", 53: f"B{generate_text(53, 90)}"}
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in texts.items()
    ]
    ids_by_doc = unpack_token_ids(corpus_pipeline.run(spark, data_dir))
    assert ids_by_doc == dict(zip(texts, encode_texts(texts.values())))


def test_stages_handle_edge_case_rows_and_very_long_text(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, generate_text("long", 150_000))]
    data_dir = write_corpus(tmp_path, rows, [(None, None)])
    docs_df = documents(spark, rows)
    *filtered_dfs, sequences_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    null_row = EDGE_CASE_ROWS[0]
    empty_row = EDGE_CASE_ROWS[1]
    duplicate_row = EDGE_CASE_ROWS[8]
    dropped_by_stage = (
        [],
        [null_row, duplicate_row],
        [duplicate_row],
        [null_row, empty_row, duplicate_row, duplicate_row],
    )
    for filtered_df, dropped_rows in zip(filtered_dfs, dropped_by_stage, strict=True):
        assert filtered_df.columns[: len(docs_df.columns)] == docs_df.columns
        assert sort_rows(
            collect_sorted_rows(filtered_df, "doc_id", "text") + dropped_rows
        ) == sort_rows(rows)
    ids_by_doc = unpack_token_ids(sequences_df)
    expected = encode_texts(text for _, text in rows)
    assert sum(map(len, ids_by_doc.values())) == sum(map(len, expected))
    assert (ids_by_doc[900], ids_by_doc[1]) == ([0], expected[-1])


def test_bpe_round_trip_digests_match_tiktoken(spark, tmp_path):
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS_FILE)
    )
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encode = tiktoken.Encoding("expected", **options).encode_ordinary
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encode(text or "")
        contents = ",".join(map(str, ids)), text or ""
        digests = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.bpe_round_trip(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS, [])
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_packed_pieces_match_checksums_and_outperform_best_fit(spark, tmp_path):
    lengths = [1000, 800, 800, 600, 400, 400]
    texts = ["a " * (length - 1) for length in [*lengths[:-1], 2 * 2048 + lengths[-1]]]
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, ids in enumerate(encode_texts(texts))
        for start in range(0, len(ids), 2048)
        for piece in [np.array(ids[start : start + 2048], "<u4")]
    ]
    result_df = queries.packed_pieces(
        spark, write_corpus(tmp_path, enumerate(texts), [])
    )
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        len(set(collect_sorted_rows(result_df, "sequence_id")))
        == 4
        < 2 + len(pack_best_fit(lengths, 2048))
    )


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.languages, 2, 4),
        (queries.quality_scores, 1, 3),
        (queries.toxicity_scores, 0, 5),
    ],
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query, fold, folds):
    # Every other text is deliberately corrupted with markup and a synthetic toxic word.
    texts = [
        generate_text(i, 60, "abcdefg") if i % 2 else generate_text(i, 60) + " ## zorg"
        for i in range(120)
    ]
    held_out = [zlib.crc32(str(i).encode()) % folds == fold for i in range(120)]

    def run_query(flip):
        classes = [i % 2 ^ (flip and held_out[i]) for i in range(120)]
        docs = [(i, text, f"lang {classes[i]}") for i, text in enumerate(texts)]
        labels = [(i, label, 1 - label) for i, label in enumerate(classes)]
        return collect_sorted_rows(query(spark, write_corpus(tmp_path, docs, labels)))

    baseline = run_query(flip=False)
    assert [row[1] for row in baseline] == held_out and len(
        {row[2:] for row in baseline}
    ) > 1
    assert run_query(flip=True) == baseline
