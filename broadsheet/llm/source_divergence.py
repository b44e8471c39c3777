"""Measure the divergence between the term distributions of a corpus's sources, per language.

A language's vocabulary is the V terms that meet a minimum document frequency. For each source, and
for the language as a whole, every vocabulary term gets an additively smoothed probability, stored
as a fixed-point ``share`` in units of 10^-9:

    share = 1 + floor(10^9 * (count + smoothing) / (all counts + smoothing * V))

All arithmetic is on integers, so the report does not depend on summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from broadsheet.functions.sql import exprs
from broadsheet.llm.chunk_terms import (
    GROUP_COLUMNS,
    select_group_texts,
    term_frequencies,
)
from broadsheet.llm.frames import checkpoint_and_cleanup
from broadsheet.operators.joins import skew_safe_join, spread
from broadsheet.operators.ordering import first_per_group, with_rank

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
FIXED_POINT_SCALE = 10**9
# Sources are compared in tiles of about TERMS_PER_TILE terms and 2 * SOURCES_PER_TILE sources.
TERMS_PER_TILE = 1_024
SOURCES_PER_TILE = 128

_TILE_COLUMNS = ["lang", "shard", "low_band", "high_band"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
    tile_terms: int = TERMS_PER_TILE,
    tile_sources: int = SOURCES_PER_TILE,
) -> DataFrame:
    """Return a divergence report with ``item, value, rank`` rows per ``lang`` and ``source``.

    Where ``part`` is 'pair', the item is another source in the same language and the value is the
    L1 distance between the two sources' shares. Where it is 'term', the items are the source's
    ``top_terms`` most overrepresented terms and the value is the source's share minus the
    language's. Ties are broken by item.

    Null names and texts are treated as empty strings, long texts are not truncated and duplicate
    rows are all counted. A source with no terms is still compared, using smoothing alone. If the
    vocabulary is empty, all distances are 0. Other columns are ignored, and empty input returns no
    rows.
    """
    if smoothing < 1:
        raise ValueError(
            "A source without terms has shares only if smoothing is at least 1"
        )
    counts = _filter_to_vocabulary(
        checkpoint_and_cleanup(term_frequencies(docs)), min_documents
    )
    groups = _compute_group_totals(
        select_group_texts(docs).select(*GROUP_COLUMNS).distinct(), counts
    )

    def smoothed_share(count_sql: str, total_sql: str) -> Column:
        numerator = (
            f"CAST({count_sql} + {smoothing} AS DECIMAL(20)) * {FIXED_POINT_SCALE}"
        )
        return expr(
            f"1 + {numerator} DIV greatest({total_sql} + {smoothing} * vocabulary, 1)"
        )

    groups = checkpoint_and_cleanup(
        groups.withColumns(
            {
                "unseen_share": smoothed_share("0", "total"),
                "shards": expr(f"greatest(ceil(vocabulary / {tile_terms}), 1)"),
                "bands": expr(f"ceil(sources / {tile_sources})"),
            }
        )
    )
    shares = skew_safe_join(counts, groups, GROUP_COLUMNS, "left").withColumn(
        "share", smoothed_share("occurrences", "total")
    )
    share_diff = col("share") - smoothed_share("lang_occurrences", "lang_total")
    terms = shares.select(
        *GROUP_COLUMNS, col("term").alias("item"), share_diff.alias("value")
    )

    partition_by = ", ".join(GROUP_COLUMNS)
    order_by = "value DESC, item"
    pairs = with_rank(
        _compute_pairwise_distances(shares, groups), partition_by, order_by
    ).withColumn("part", lit("pair"))
    terms = first_per_group(
        terms.filter("value > 0"), partition_by, order_by, top_terms
    )
    report = pairs.unionByName(terms.withColumn("part", lit("term")))
    return report.select(*GROUP_COLUMNS, "part", "item", "value", "rank")


def _filter_to_vocabulary(frequencies: DataFrame, min_documents: int) -> DataFrame:
    """Keep only vocabulary terms, with their per-group and per-language occurrence counts."""
    vocabulary = (
        frequencies.groupBy("lang", "term")
        .agg(
            *exprs(
                "sum(documents) AS lang_documents",
                "sum(occurrences) AS lang_occurrences",
            )
        )
        .filter(col("lang_documents") >= min_documents)
    )
    filtered = skew_safe_join(frequencies, vocabulary, ["lang", "term"])
    return checkpoint_and_cleanup(
        filtered.select(*GROUP_COLUMNS, "term", "occurrences", "lang_occurrences")
    )


def _compute_group_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each group's ``total`` and its language's ``lang_total, sources, vocabulary``."""
    totals = counts.groupBy(*GROUP_COLUMNS).agg(F.sum("occurrences").alias("total"))
    groups = groups.join(totals, GROUP_COLUMNS, "left").fillna(0)
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    lang_totals = groups.groupBy("lang").agg(
        *exprs("sum(total) AS lang_total", "count(*) AS sources")
    )
    return skew_safe_join(
        groups, lang_totals.join(vocab_sizes, "lang", "left").fillna(0), "lang", "left"
    )


def _compute_pairwise_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the L1 distance between every pair of sources in a language.

    To avoid materializing a row per pair and term, terms are hashed into shards and sources into
    bands. A tile covers one shard and two bands. It has a row for each term that a source uses,
    plus a null-term placeholder row per source so that every source is represented.
    """
    common_cols = [*GROUP_COLUMNS, "unseen_share", "vocabulary", "bands"]
    term_rows = shares.selectExpr(
        *common_cols, "pmod(xxhash64(term), shards) AS shard", "term", "share"
    )
    placeholder_rows = groups.selectExpr(
        *common_cols, "explode(sequence(0, shards - 1)) AS shard"
    )
    return (
        term_rows.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("band", expr("pmod(xxhash64(source), bands)"))
        .withColumn("partner", expr("explode(sequence(0, bands - 1))"))
        .selectExpr(
            "*",
            "least(band, partner) AS low_band",
            "greatest(band, partner) AS high_band",
        )
        .transform(spread, *_TILE_COLUMNS)
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(
            _compute_tile_distances,
            "lang STRING, source STRING, item STRING, value LONG",
        )
        .groupBy(*GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances.

    Shard 0 contributes each pair's baseline: the distance if neither source used any term. Every
    tile then adds the correction for its own terms.
    """
    source_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    source_names = source_rows["source"]
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    unseen_shares, bands, partners = (
        source_rows[c].to_numpy() for c in ("unseen_share", "band", "partner")
    )
    matrix = np.repeat(unseen_shares[:, None], len(terms.dictionary), axis=1)
    row_indices = pc.index_in(term_rows["source"], source_names).to_numpy()
    matrix[row_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()

    n_baseline_terms = (
        tile["vocabulary"][0].as_py() if tile["shard"][0].as_py() == 0 else 0
    )
    distances = np.array([np.abs(matrix - row).sum(axis=1) for row in matrix])
    distances += (n_baseline_terms - matrix.shape[1]) * np.abs(
        unseen_shares[:, None] - unseen_shares
    )
    left, right = np.nonzero(
        (partners[:, None] == bands) & ~np.eye(len(bands), dtype=bool)
    )
    pairs = (
        source_rows.select(GROUP_COLUMNS)
        .take(left)
        .append_column("item", source_names.take(right))
    )
    return pairs.append_column("value", [distances[left, right]])
