"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is
compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    first,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from broadsheet.llm import arrays
from broadsheet.llm.frames import (
    select_id_and_text,
    is_sample_candidate,
    checkpoint_and_cleanup,
    text_or_empty,
)
from broadsheet.operators.joins import broadcast_if_small, skew_safe_join
from broadsheet.operators.ordering import number_rows

UNDETERMINED_LANG = "und"
# Number of dictionaries broadcast at a time. Each additional group costs another pass over the data.
LANGUAGES_PER_GROUP = 256
DICTIONARY_WORD_PATTERN = r"[\p{L}\p{M}]{1,32}"
# Long texts are compressed in frames so that matches come from the dictionary, not the text itself.
FRAME_BYTES = 4096
_LANGUAGE_SCORE_SCHEMA = (
    "doc_id LONG, digest BINARY, best_lang STRING, smallest DOUBLE, second DOUBLE"
)


def train_dictionaries(
    docs: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 64 << 10
) -> DataFrame:
    """Build a compression dictionary for each language.

    Returns ``lang``, ``content`` and ``rank`` (by distinct text count, descending). Each dictionary
    is built from a hash-based sample of at most ``sample_size`` distinct, untruncated texts. Rows
    with a null language are ignored, and a language whose texts have no letters gets no dictionary.
    The number of languages is unbounded.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    hashed = labelled.filter(col("lang").isNotNull()).withColumn(
        "draw", xxhash64("text")
    )
    distinct_hashes = checkpoint_and_cleanup(hashed.select("lang", "draw").distinct())
    lang_counts = distinct_hashes.groupBy("lang").count()

    lang_window = Window.partitionBy("lang")
    sampled_hashes = checkpoint_and_cleanup(
        skew_safe_join(distinct_hashes, lang_counts, "lang")
        .filter(is_sample_candidate(col("draw"), sample_size, col("count")))
        .withColumn("place", row_number().over(lang_window.orderBy("draw")))
        .filter(col("place") <= sample_size)
    )
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(DICTIONARY_WORD_PATTERN), 0)
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        lang_window.orderBy(desc("count"), "word")
    )
    # Put the most frequent words last, where match offsets are shortest.
    sorted_words = sort_array(collect_list(struct("used", "word")), asc=False)["word"]
    contents = (
        skew_safe_join(
            hashed, broadcast_if_small(sampled_hashes), ["lang", "draw"], "left_semi"
        )
        .distinct()
        .select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("used", cumulative_bytes)
        .filter(col("used") < dictionary_bytes)
        .groupBy("lang")
        .agg(
            concat_ws(" ", lit(""), sorted_words, lit(""))
            .cast("binary")
            .alias("content")
        )
    )
    dictionaries = checkpoint_and_cleanup(contents.join(lang_counts, "lang"))
    return number_rows(dictionaries, [desc("count"), "lang"], "rank").rows.drop("count")


def identify_language(
    docs: DataFrame,
    dictionaries: DataFrame,
    min_margin: float = 0.03,
    languages_per_group: int = LANGUAGES_PER_GROUP,
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``margin`` and the predicted ``lang`` for each input row.

    ``margin`` is the fraction of bytes the best dictionary saves over the second best, or over an
    empty dictionary if there is only one. Below ``min_margin``, ``lang`` is 'und'. Ties are broken
    by lowest ``rank``. Both language columns are 'und', with a margin of 0, if the text is null or
    has no letters, or if there are no dictionaries. Long texts are not truncated, duplicate rows
    are preserved, other columns are ignored and empty input returns no rows.
    """
    texts = select_id_and_text(docs, unhex(md5(text_or_empty())).alias("digest"))
    scores, last_rank = None, 0
    while True:
        group = (
            dictionaries.filter(f"rank > {last_rank}")
            .sort("rank")
            .take(languages_per_group)
        )
        if scores is None:
            scores = _score_language_group(
                texts, group, is_alone=dictionaries.limit(2).count() < 2
            )
        elif group:
            scores = checkpoint_and_cleanup(
                _merge_language_scores(
                    scores, _score_language_group(texts, group, is_alone=False)
                )
            )
        if len(group) < languages_per_group:
            break
        last_rank = group[-1].rank

    margin = expr("nvl2(best_lang, (second - smallest) / second, 0D)")
    best_lang = coalesce("best_lang", lit(UNDETERMINED_LANG))
    predicted_lang = when(margin >= min_margin, best_lang).otherwise(UNDETERMINED_LANG)
    columns = {"best_lang": best_lang, "margin": margin, "lang": predicted_lang}
    return scores.withColumns(columns).select("doc_id", *columns)


def _score_language_group(
    texts: DataFrame, group: list[Row], is_alone: bool
) -> DataFrame:
    """Return each text's best language in ``group`` and its two smallest compressed sizes.

    The language is null for texts without letters. Set ``is_alone`` if there are fewer than two
    dictionaries overall, to pad the group with empty ones as a baseline.
    """
    langs = pa.array([row.lang for row in group] or [None], pa.string())
    contents = [bytes(row.content) for row in group] + [b""] * (
        2 - len(group)
    ) * is_alone
    broadcast_contents = texts.sparkSession.sparkContext.broadcast(contents)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [
            _build_compressor(content) for content in broadcast_contents.value
        ]
        for batch in arrays.split_batches(batches):
            sizes = _compressed_sizes(batch["text"], compressors)
            has_letter = pc.match_substring_regex(batch["text"], r"\p{L}")
            lang_sizes = sizes[:, : len(langs)]
            columns = {
                "best_lang": pc.if_else(
                    has_letter, langs.take(lang_sizes.argmin(axis=1)), None
                ),
                "smallest": lang_sizes.min(axis=1),
                "second": np.sort(np.c_[sizes, np.full(len(batch), np.inf)], axis=1)[
                    :, 1
                ],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": batch["digest"], **columns}
            )

    return texts.mapInArrow(score_partition, _LANGUAGE_SCORE_SCHEMA)


def _merge_language_scores(
    current_scores: DataFrame, new_scores: DataFrame
) -> DataFrame:
    candidate = first(struct("best_lang", "smallest", "second")).alias("rival")
    return skew_safe_join(
        current_scores, new_scores.groupBy("digest").agg(candidate), "digest", "left"
    ).selectExpr(
        "doc_id",
        "digest",
        "IF(rival.smallest < smallest, rival.best_lang, best_lang) AS best_lang",
        "least(smallest, rival.smallest) AS smallest",
        "least(greatest(smallest, rival.smallest), second, rival.second) AS second",
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length leaves literals uncompressed. Entropy coding would
    # make them so cheap in a short text that a dictionary with no matches could score best.
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=max(17, len(content).bit_length()),
        hash_log=16,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each text's lowercased words, per compressor.

    Words are deduplicated first, as repeats would match the first occurrence under any dictionary.
    """
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    normalized = np.where(is_letter, data, np.uint8(ord(" "))).tobytes()
    frames, text_indices = [], []
    for row in range(len(texts)):
        text = b" %b " % b" ".join(
            dict.fromkeys(normalized[offsets[row] : offsets[row + 1]].split())
        )
        for start in range(0, len(text), FRAME_BYTES):
            frames.append(text[start : start + FRAME_BYTES])
            text_indices.append(row)
    sizes = [
        [len(compressor.compress(frame)) for frame in frames]
        for compressor in compressors
    ]
    return np.column_stack(
        [np.bincount(text_indices, frame_sizes) for frame_sizes in sizes]
    )
