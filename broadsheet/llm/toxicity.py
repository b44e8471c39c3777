"""Toxicity scoring with a weighted finite-state grammar.

A lexicon maps each word to a class, and the grammar in `toxicity_grammar` scores every clause that
contains a possible attack. Labels are used to extend the lexicon with corpus-specific cues, either
whole words or stems (written ``stem*``), and may adjust the cutoff. Scoring does not shuffle text.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from broadsheet.functions.sql import exprs, isin_sql
from broadsheet.llm import arrays
from broadsheet.llm import toxicity_grammar as grammar
from broadsheet.llm.cutoffs import Cutoffs
from broadsheet.llm.frames import (
    sample_by_hash,
    select_id_and_text,
    clean_labels,
    checkpoint_and_cleanup,
)
from broadsheet.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    spread,
    union_all,
)

# Normalize Unicode punctuation and whitespace to ASCII before tokenizing.
PUNCTUATION_REPLACEMENTS = {
    "[«»“”„]": '"',
    "[…。！？]": ".",
    "[–—]": ",",
    "[‘’¡¿\u00a0\u2000-\u200a\u202f\u3000]": " ",
}
CLAUSE_END = -1
PUNCTUATION_SYMBOLS = {
    '"': grammar.QUOTE,
    **dict.fromkeys(",:", grammar.PAUSE),
    **dict.fromkeys(".!?;\n", CLAUSE_END),
}
STEM_LENGTHS = range(3, 9)
MIN_TOXIC_DOCS = 3
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
MIN_LIFT = 25
# A cue in at least this many toxic documents and no clean ones is an INSULT, otherwise a SLIGHT.
MIN_INSULT_DOCS = 10
# Batch size for fetching top candidates to the driver. Does not affect which cues are selected.
CUES_PER_FETCH = 256
# Long texts contain some cues by chance, so subtract this multiple of clean texts' weight per token.
CHANCE_MULTIPLE = 3
DEFAULT_CUTOFF = 0.75
# Weight at which a toxic document counts as covered by the lexicon: one INSULT or three SLIGHTs.
EXPLAINED_WEIGHT = 1.0


def _build_seed_lexicon() -> dict[str, int]:
    return {
        word: word_class
        for word_class, words in grammar.SEED_WORDS.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of word classes, a per-token weight allowance and a cutoff on the excess weight."""

    lexicon: Mapping[str, int] = field(default_factory=_build_seed_lexicon)
    allowance: float = 0.0
    cutoff: float = DEFAULT_CUTOFF

    def excess(self) -> Column:
        """Return the weight above the allowance, using the output columns of `score_clauses`."""
        return greatest(col("weight") - self.allowance * col("n_tokens"), lit(0.0))

    def score(self) -> Column:
        """Return a score between 0 and 1 that equals 0.5 at the cutoff."""
        return self.excess() / (self.excess() + self.cutoff)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 5000
) -> DataFrame:
    """Fit a model on ``labels.toxic`` and give every row a ``score``; 0.5 or more means toxic.

    Also returns the columns of `score_clauses`. Null or empty text scores 0. Without usable labels,
    the seed lexicon and default cutoff are used. Long texts are not truncated, and identical texts
    get the same score. Duplicate rows are each scored, other columns are ignored and empty input
    returns no rows.
    """
    model = learn_lexicon(docs, labels, sample_docs)
    doc_weights = checkpoint_and_cleanup(score_clauses(docs, model))
    return doc_weights.withColumn(
        "score", calibrate_model(model, doc_weights, labels).score()
    )


def score_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, matching ``n_clauses`` and their total ``weight`` per row."""
    transducer = grammar.build_grammar()
    lexicon = {**model.lexicon, **PUNCTUATION_SYMBOLS}

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            tokens = _Tokens.of(batch["text"])
            symbols = _classify_words(tokens.distinct, lexicon)[tokens.kinds]
            starts, lengths = arrays.find_runs(tokens.docs, symbols == CLAUSE_END)
            cue_positions = np.flatnonzero(
                np.isin(symbols, [*grammar.INSULT_WEIGHTS, grammar.HARM])
            )
            clause_indices = np.unique(
                np.searchsorted(starts, cue_positions, "right") - 1
            )
            is_quoted = _compute_quote_mask(tokens, symbols)[starts].tolist()
            clauses = (
                [grammar.QUOTE] * is_quoted[i]
                + symbols[starts[i] : starts[i] + lengths[i]].tolist()
                for i in clause_indices
            )
            weights = np.fromiter(map(transducer.weigh, clauses), float)
            doc_indices = tokens.docs[starts[clause_indices]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.bincount(tokens.docs, minlength=len(batch)),
                    "n_clauses": np.bincount(
                        doc_indices[weights > 0], minlength=len(batch)
                    ),
                    "weight": np.bincount(doc_indices, weights, len(batch)).astype(
                        float
                    ),
                }
            )

    schema = "doc_id LONG, n_tokens LONG, n_clauses LONG, weight DOUBLE"
    return select_id_and_text(docs).mapInArrow(score_batches, schema)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 5000
) -> ToxicityModel:
    """Extend the seed lexicon with words and stems that separate toxic documents from clean ones.

    Samples at most ``sample_docs`` documents per label and deduplicates them. Cues are selected by
    greedy set cover over the toxic documents, so a word that merely co-occurs with an insult in
    many near-duplicates is not mistaken for one.
    """
    labels = checkpoint_and_cleanup(clean_labels(labels, "toxic"))
    sampled_labels = union_all(
        sample_by_hash(labels.filter(f"label = {label}"), "doc_id", sample_docs)
        for label in (0, 1)
    )
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    texts = (
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).drop("doc_id")
    )
    sample = checkpoint_and_cleanup(
        spread(texts.distinct(), "text").withColumn("doc", xxhash64("text"))
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    seed_lexicon = _build_seed_lexicon()
    if len(label_counts) < 2:
        return ToxicityModel(seed_lexicon)

    has_min_lift = (
        col("toxic") / label_counts[1] >= MIN_LIFT * col("clean") / label_counts[0]
    )
    is_insult = (col("docs") >= MIN_INSULT_DOCS) & (col("clean") == 0)
    candidates = checkpoint_and_cleanup(
        sample.mapInArrow(_count_cues, "cue STRING, docs LONG, toxic LONG, clean LONG")
        .groupBy("cue")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("docs", "toxic", "clean")
            )
        )
        .filter(
            ((col("docs") >= MIN_TOXIC_DOCS) & has_min_lift)
            | col("cue").isin(*seed_lexicon)
        )
        .select(
            "cue",
            when(is_insult, grammar.INSULT).otherwise(grammar.SLIGHT).alias("kind"),
            expr("toxic / (toxic + clean) AS purity"),
        )
    )
    # collect_list is bounded: each cue has at most one entry per toxic document in the sample.
    postings = checkpoint_and_cleanup(
        sample.filter("label = 1")
        .mapInArrow(_find_cues, "cue STRING, doc LONG, words LONG, surprise DOUBLE")
        .transform(skew_safe_join, broadcast_if_small(candidates), "cue")
        .groupBy("cue", "kind", "purity")
        .agg(collect_list(struct("doc", "words", "surprise")).alias("holders"))
    )
    cover = _GreedyCueCover()
    is_seed = col("cue").isin(*seed_lexicon)
    for row in postings.filter(is_seed).sort("cue").collect():
        # Seed words keep their class, except that a SLIGHT may be promoted to an INSULT.
        if seed_lexicon[row.cue] in grammar.INSULT_WEIGHTS:
            cover.take(
                row,
                row.kind if seed_lexicon[row.cue] == grammar.SLIGHT else grammar.INSULT,
            )
    cover.extend(postings.filter(~is_seed))
    return ToxicityModel(seed_lexicon | cover.taken)


def calibrate_model(
    model: ToxicityModel, doc_weights: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Fit the allowance on all labelled documents; move the cutoff if errors drop significantly."""
    labels = clean_labels(labels, "toxic")
    labelled = skew_safe_join(doc_weights, labels, "doc_id")
    label = col("label")
    weight_per_token = try_divide(F.sum("weight"), F.sum("n_tokens"))
    (base_rate,) = labelled.filter(label == 0).agg(weight_per_token).first()
    candidates = model, replace(model, allowance=CHANCE_MULTIPLE * (base_rate or 0.0))
    is_toxic = label == 1
    error_counts = labelled.agg(
        *(count_if((candidate.score() >= 0.5) != is_toxic) for candidate in candidates)
    )
    baseline_errors, model = min(
        zip(error_counts.first(), candidates), key=lambda pair: pair[0]
    )

    cutoffs, _, errors = Cutoffs.of(
        doc_weights.select("doc_id", model.excess().alias("score")), labels
    )
    # Require a positive cutoff so that a document with no matching clause is never toxic.
    errors = np.where(cutoffs > 0, errors, np.inf)
    if errors.min() >= baseline_errors - 3 * math.sqrt(baseline_errors):
        return model
    return replace(model, cutoff=float(cutoffs[errors.argmin()]))


class _Tokens(NamedTuple):
    """Dictionary-encoded lowercase word and punctuation tokens, in text order.

    For each token, ``kinds`` holds its index into ``distinct`` and ``docs`` its document index.
    """

    distinct: pa.Array
    kinds: np.ndarray
    docs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        for pattern, replacement in PUNCTUATION_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        data, doc_offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
        is_word_byte = np.array(
            [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
        )[data]
        is_token_byte = (
            is_word_byte
            | np.array([chr(byte) in PUNCTUATION_SYMBOLS for byte in range(256)])[data]
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[doc_offsets] = False
        is_token_start = is_token_byte & ~continues_word[:-1]
        token_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_token_start), doc_offsets)
        )
        token_offsets = np.flatnonzero(np.append(is_token_start[is_token_byte], True))
        tokens = arrays.split_bytes(
            data[is_token_byte], token_offsets
        ).dictionary_encode()
        vocabulary = tokens.dictionary.cast(pa.string())
        return cls(vocabulary, tokens.indices.to_numpy(), arrays.owners(token_counts))


def _compute_quote_mask(tokens: _Tokens, symbols: np.ndarray) -> np.ndarray:
    """Return whether a quote is open before each token, ignoring any left unclosed on its line."""
    is_newline = np.asarray(pc.equal(tokens.distinct, "\n"))[tokens.kinds]
    starts, lengths = arrays.find_runs(tokens.docs, is_newline)
    quote_cumsum = arrays.lengths_to_offsets(symbols == grammar.QUOTE)
    at_line_start, at_line_end = (
        np.repeat(quote_cumsum[offsets], lengths)
        for offsets in (starts, starts + lengths)
    )
    return ((quote_cumsum[:-1] - at_line_start) % 2 == 1) & (
        quote_cumsum[:-1] < at_line_end
    )


def _iter_cue_forms(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield word indices and their cues, from the shortest stems to whole words (most specific)."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths > length)
        stems = pc.utf8_slice_codeunits(words.take(word_indices), 0, length)
        yield word_indices, pc.binary_join_element_wise(stems, "*", "")
    yield np.arange(len(words)), words


def _classify_words(words: pa.Array, lexicon: Mapping[str, int]) -> np.ndarray:
    cues = pa.array(list(lexicon))
    classes = np.array(list(lexicon.values()))
    symbols = np.full(len(words), grammar.OTHER, np.int8)
    for word_indices, forms in _iter_cue_forms(words):
        cue_indices = pc.index_in(forms, cues).fill_null(-1).to_numpy()
        symbols[word_indices[cue_indices >= 0]] = classes[cue_indices[cue_indices >= 0]]
    return symbols


def _iter_cue_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the cues, document indices, cue indices and word counts for each cue form.

    The last three are parallel arrays that count the distinct matching words per document and cue.
    """
    tokens = _Tokens.of(texts)
    pair_keys = np.sort(tokens.kinds.astype(np.int64) * len(texts) + tokens.docs)
    token_ids, doc_indices = np.divmod(
        pair_keys[arrays.find_runs(pair_keys)[0]], len(texts)
    )
    for word_indices, forms in _iter_cue_forms(tokens.distinct):
        forms = forms.dictionary_encode()
        token_to_cue = np.full(len(tokens.distinct), -1)
        token_to_cue[word_indices] = forms.indices.to_numpy()
        cue_indices = token_to_cue[token_ids]
        pair_keys, word_counts = np.unique(
            (cue_indices * len(texts) + doc_indices)[cue_indices >= 0],
            return_counts=True,
        )
        yield forms.dictionary, pair_keys % len(texts), pair_keys // len(
            texts
        ), word_counts


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each cue's toxic ``docs`` and its matching words in ``toxic`` and ``clean`` documents."""
    for batch in arrays.split_batches(batches, limit=4 * arrays.MAX_BATCH_BYTES):
        for cues, doc_indices, cue_indices, word_counts in _iter_cue_occurrences(
            batch["text"]
        ):
            is_toxic = batch["label"].to_numpy()[doc_indices] == 1
            counts = {
                "docs": is_toxic,
                "toxic": word_counts * is_toxic,
                "clean": word_counts * ~is_toxic,
            }
            sums = {
                name: np.bincount(cue_indices, values).astype(int)
                for name, values in counts.items()
            }
            yield pa.record_batch({"cue": cues, **sums})


def _find_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per cue and document that contains it.

    ``surprise`` grows with the cue's density in the text, as dense matches are less likely to occur
    by chance.
    """
    for batch in arrays.split_batches(batches):
        sizes_kb = arrays.byte_lengths(batch["text"]) / 1000
        for cues, doc_indices, cue_indices, word_counts in _iter_cue_occurrences(
            batch["text"]
        ):
            columns = {
                "cue": cues.take(cue_indices),
                "doc": batch["doc"].take(doc_indices),
                "words": word_counts,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "surprise": np.log1p(10 * word_counts / sizes_kb[doc_indices]),
                }
            )


class _GreedyCueCover:
    """Greedy set cover state: selected cues and classes (``taken``), and toxic document weights."""

    def __init__(self):
        self.taken: dict[str, int] = {}
        self._weights: dict[int, float] = defaultdict(float)

    def take(self, row: Row, kind: int) -> None:
        self.taken[row.cue] = kind
        for doc, word_count, _ in row.holders:
            self._weights[doc] += word_count * grammar.INSULT_WEIGHTS[kind]

    def extend(self, candidates: DataFrame) -> None:
        """Greedily select cues for as long as they match enough uncovered toxic documents.

        Uses lazy greedy evaluation: Spark ranks all candidates by gain and the driver fetches the
        top batch. Gains never increase, so a fetched cue can be selected as long as its recomputed
        gain beats that of the best candidate outside the batch.
        """
        processed_cues = []
        gain_sql = "purity * aggregate(open, 0D, (total, surprise) -> total + surprise)"
        while True:
            covered_docs = [
                doc
                for doc, weight in self._weights.items()
                if weight >= EXPLAINED_WEIGHT
            ]
            uncovered_sql = (
                f"h.doc NOT IN ({', '.join(map(str, covered_docs))})"
                if covered_docs
                else "true"
            )
            top_candidates = (
                candidates.filter(f"NOT {isin_sql('cue', processed_cues)}")
                .withColumn(
                    "open", expr(f"filter(holders, h -> {uncovered_sql}).surprise")
                )
                .filter(size("open") >= MIN_TOXIC_DOCS)
                .sort(
                    *exprs(
                        f"-round({gain_sql}, 6)", "-length(replace(cue, '*'))", "cue"
                    )
                )
                .drop("open")
                .take(CUES_PER_FETCH + 1)
            )
            heap = sorted((self._merit(row), row) for row in top_candidates)
            priority_bound = heap.pop()[0] if len(heap) > CUES_PER_FETCH else None
            while heap and (priority_bound is None or heap[0][0] < priority_bound):
                cached_priority, row = heapq.heappop(heap)
                if (priority := self._merit(row)) == cached_priority:
                    processed_cues.append(row.cue)
                    if not any(
                        _cue_subsumes(row.cue, c) or _cue_subsumes(c, row.cue)
                        for c in self.taken
                    ):
                        self.take(row, row.kind)
                elif priority is not None:
                    heapq.heappush(heap, (priority, row))
            if priority_bound is None:
                return

    def _merit(self, row: Row) -> tuple | None:
        """Return a best-first sort key, or None if the cue matches too few uncovered documents."""
        gains = [
            gain
            for doc, _, gain in row.holders
            if self._weights[doc] < EXPLAINED_WEIGHT
        ]
        if len(gains) < MIN_TOXIC_DOCS:
            return None
        return (
            -round(row.purity * math.fsum(gains), 6),
            -len(row.cue.rstrip("*")),
            row.cue,
        )


def _cue_subsumes(cue: str, other: str) -> bool:
    return cue.endswith("*") and other.startswith(cue[:-1])
