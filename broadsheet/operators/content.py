"""Content-based recommendation using TF-IDF similarity to a user's recently read articles."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from broadsheet.functions.scores import TIE_TOLERANCE, order_by_score_sql, harmonic_mean
from broadsheet.functions.sql import exprs
from broadsheet.functions.text import words_text
from broadsheet.operators import tfidf
from broadsheet.operators.interactions import USER_ITEM_KEY, get_distinct_reads
from broadsheet.operators.joins import skew_safe_join, translate, fill_missing_groups
from broadsheet.operators.ordering import (
    first_per_group,
    top_n_with_ties,
    number_rows,
    number_within,
    with_monotonic_id,
)
from broadsheet.operators.sparse_join import APPROXIMATE_SHARE, Limits, SparseJoin
from broadsheet.workspace import materialize

N_SEEDS = 3
N_SIMILAR_ARTICLES = 5
SEED_CRITERIA = ("event_time", "active_time")
# Over-fetch factor: point-in-time queries first filter the all-time top AS_OF_DEPTH * k neighbours.
AS_OF_DEPTH = 4


class ContentIndex:
    """TF-IDF index, fitted once on a corpus with one row of ``text`` per ``doc_id``.

    Results contain ``doc_id``, ``neighbour_id`` and ``cosine``, plus ``rank`` for top-k queries.
    """

    def __init__(self, corpus: DataFrame, limits: Limits = Limits()):
        self._limits = limits
        articles, self._size = number_rows(corpus, ["doc_id"], "id")
        self._ids = articles.select("id", "doc_id")
        self._counts = tfidf.corpus_terms(articles, "id")
        self._vocabulary = tfidf.build_vocabulary(self._counts, self._size)

    @cached_property
    def _vectors(self) -> DataFrame:
        """Compact vectors, valid only for comparing indexed articles with each other."""
        weights = tfidf.compute_term_weights(
            self._counts, self._vocabulary, "id", ["doc_freq"]
        )
        merged = tfidf.merge_singleton_terms(weights, "id")
        return materialize(merged.selectExpr("id", "term AS feature", "weight"))

    def similar_pairs(self, min_cosine: float) -> DataFrame:
        """Return pairs ``doc_id < neighbour_id`` scoring at least ``min_cosine``, with ``shared`` terms."""
        join = SparseJoin(self._vectors, self._vectors, limits=self._limits)
        return self._decode(join.pairs(min_cosine, "src < dst"), self._ids)

    def neighbours(
        self,
        k: int = N_SIMILAR_ARTICLES,
        of: DataFrame | None = None,
        include_self: bool = True,
        pad: bool = True,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of every article, or of each ``doc_id`` in ``of``.

        If ``pad`` is set, short lists are padded with the lowest remaining ids at cosine 0.
        """
        ids, query_vectors = self._ids, self._vectors
        if of is not None:
            requested = ids.join(of.select("doc_id").distinct(), "doc_id")
            ids = materialize(requested.select("id", "doc_id"))
            query_vectors = query_vectors.join(ids, "id", "left_semi")
        self_pairs = None if include_self else ids.selectExpr("id AS src", "id AS dst")
        nearest = (
            SparseJoin(query_vectors, self._vectors, self_pairs, self._limits)
            .top(k)
            .drop("shared")
        )
        if pad:
            padding = ids.selectExpr(
                "id AS src", f"explode(sequence(1L, {k + 1}L)) AS dst"
            )
            padding = padding.filter(
                f"dst <= {self._size} AND ({include_self} OR dst != src)"
            )
            nearest = pad_neighbour_lists(nearest, padding, k)
        return self._decode(nearest, ids)

    def neighbours_as_of(
        self, queries: DataFrame, arrivals: DataFrame, k: int = N_SIMILAR_ARTICLES
    ) -> DataFrame:
        """Return padded point-in-time ``neighbours`` for each ``doc_id`` in ``queries``.

        A query's candidates are the ``arrivals`` whose ``place`` is below its ``known`` cutoff.
        ``place`` is the zero-based arrival position, or -1 for pre-existing articles. Most queries
        are answered by filtering an over-fetched list, computed once per article over all arrivals.
        Those left with fewer than ``k`` results fall back to a search over dyadic intervals.
        """
        queries = queries.select("doc_id", "known").distinct()
        queries = materialize(
            skew_safe_join(queries, self._ids, "doc_id").select("id", "known")
        )
        arrivals = materialize(arrivals.join(self._ids, "doc_id").select("id", "place"))
        query_vectors, candidate_vectors = (
            materialize(
                self._vectors.join(df.select("id").distinct(), "id", "left_semi")
            )
            for df in (queries, arrivals)
        )
        candidate_lists = (
            SparseJoin(query_vectors, candidate_vectors, limits=self._limits)
            .top(AS_OF_DEPTH * k)
            .filter(f"score > {TIE_TOLERANCE}D")
            .transform(skew_safe_join, arrivals.toDF("dst", "place"), "dst")
            .groupBy(expr("src AS id"))
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank, dst, score, place))) AS list"
                )
            )
        )
        as_of_lists = materialize(
            skew_safe_join(queries, candidate_lists, "id", "left").withColumn(
                "list",
                expr(f"slice(filter(list, entry -> entry.place < known), 1, {k})"),
            )
        )
        is_full = expr(f"array_size(list) <=> {k}")
        nearest = (
            as_of_lists.filter(is_full)
            .selectExpr("id AS src", "known", "posexplode(list) AS (before, entry)")
            .selectExpr(
                "src", "known", "entry.dst", "entry.score", "before + 1 AS rank"
            )
        )
        fallback_queries = as_of_lists.filter(~is_full).drop("list")
        if not fallback_queries.isEmpty():
            nearest = nearest.unionByName(
                self._search_stretches(fallback_queries, arrivals, k)
            )
        return self._decode(nearest, self._ids)

    def _search_stretches(
        self, queries: DataFrame, arrivals: DataFrame, k: int
    ) -> DataFrame:
        """Return padded neighbours for each ``id`` and ``known`` cutoff, however low the cutoff.

        The positions below a cutoff decompose into one dyadic interval (``stretch``) per set bit.
        Each article is therefore indexed at most once per interval size, and a single search covers
        all cutoffs.
        """
        (max_cutoff,) = queries.agg(F.max("known")).first()
        # Pre-existing articles form one extra level with a single interval.
        top_level = (max_cutoff or 0).bit_length()
        levels_expr = f"explode(sequence(0, {top_level})) AS level"
        interval_members = materialize(
            arrivals.selectExpr("*", levels_expr)
            .filter(
                f"IF(level = {top_level}, place < 0, place >= 0 AND (place >> level) % 2 = 0)"
            )
            .selectExpr(
                "id",
                "64 * id + level AS dst",
                "64 * (place >> level) + level AS stretch",
            )
        )
        query_intervals = (
            queries.selectExpr("*", levels_expr)
            .filter(f"level = {top_level} OR (known >> level) % 2 = 1")
            .selectExpr("id", "known", "64 * ((known >> level) - 1) + level AS stretch")
        )
        probes = with_monotonic_id(
            query_intervals.select("id", "stretch").distinct(), ["id"], "src"
        )
        query_terms = (
            self._vectors.join(queries.select("id").distinct(), "id")
            .select("feature")
            .distinct()
        )
        pruned_vectors = materialize(
            skew_safe_join(self._vectors, query_terms, "feature", "left_semi")
        )

        def build_vectors(df: DataFrame, id_column: str) -> DataFrame:
            entries = skew_safe_join(df, pruned_vectors, "id")
            feature_expr = "stretch || ' ' || feature AS feature"
            return materialize(
                entries.selectExpr(f"{id_column} AS id", feature_expr, "weight")
            )

        join = SparseJoin(
            build_vectors(probes, "src"),
            build_vectors(interval_members, "dst"),
            limits=self._limits,
        )
        lowest_ids = first_per_group(interval_members.drop("id"), "stretch", "dst", k)
        interval_top_k = pad_neighbour_lists(
            join.top(k), skew_safe_join(probes, lowest_ids, "stretch"), k
        )
        merged = skew_safe_join(
            query_intervals, interval_top_k.join(probes, "src"), ["id", "stretch"]
        ).selectExpr("id AS src", "known", "dst DIV 64 AS dst", "score")
        return first_per_group(
            merged, "src, known", order_by_score_sql("score", "dst"), k
        )

    def approximate_neighbours(
        self,
        k: int = N_SIMILAR_ARTICLES,
        approximation_ratio: float = APPROXIMATE_SHARE,
    ) -> DataFrame:
        """Return ``k`` approximate nearest neighbours per article, excluding the article itself.

        At each rank, the true cosine is at least ``approximation_ratio`` times the best possible.
        """
        self_pairs = self._ids.selectExpr("id AS src", "id AS dst")
        join = SparseJoin(
            self._vectors, self._vectors, self_pairs, self._limits.for_estimates()
        )
        return self._decode(join.top(k, approximation_ratio).drop("shared"), self._ids)

    def neighbours_of_new(
        self, articles: DataFrame, k: int = N_SIMILAR_ARTICLES
    ) -> DataFrame:
        """Return the ``k`` nearest indexed articles for unseen texts, without refitting."""
        numbered = with_monotonic_id(articles, ["doc_id"], "id")
        vectors = self._weigh(tfidf.corpus_terms(numbered, "id"))
        nearest = SparseJoin(
            vectors, self._weigh(self._counts), limits=self._limits
        ).top(k)
        return self._decode(nearest.drop("shared"), numbered.select("id", "doc_id"))

    def _weigh(self, counts: DataFrame) -> DataFrame:
        weights = tfidf.compute_term_weights(counts, self._vocabulary, "id")
        return materialize(weights.selectExpr("id", "term AS feature", "weight"))

    def _decode(self, pairs: DataFrame, source_ids: DataFrame) -> DataFrame:
        return (
            pairs.transform(translate, "src", source_ids, "doc_id")
            .transform(translate, "dst", self._ids, "neighbour_id")
            .selectExpr("* EXCEPT (score)", "least(score, 1D) AS cosine")
        )


def pad_neighbour_lists(nearest: DataFrame, padding: DataFrame, k: int) -> DataFrame:
    """Add the ``padding`` pairs at score 0 and re-rank, keeping the top ``k`` per ``src``."""
    return (
        nearest.select("src", "dst", "score")
        .union(padding.selectExpr("src", "dst", "0D"))
        .repartition("src")
        .groupBy("src", "dst")
        .agg(expr("max(score) AS score"))
        .transform(first_per_group, "src", order_by_score_sql("score", "dst"), k)
    )


def build_corpus_from_history(history: DataFrame) -> DataFrame:
    """Build a corpus from prepared events, using each article's latest words as its ``text``."""
    latest = history.groupBy("doc_id").agg(expr("max_by(words, seq) AS words"))
    return latest.select("doc_id", words_text("words").alias("text"))


def select_seed_events(
    events: DataFrame,
    n: int = N_SEEDS,
    order_by: str = "event_time",
    distinct: bool = False,
) -> DataFrame:
    """Return each user's top ``n`` article visits by descending ``order_by``, including ties.

    Repeat visits count towards ``n`` unless ``distinct`` is set, which keeps only the user's
    top-ranked visit to each article.
    """
    visits = events.filter("doc_id IS NOT NULL").select(
        *USER_ITEM_KEY, *_get_tie_breaker_columns(events), order_by
    )
    if distinct:
        sort_order = f"nanvl({order_by}, NULL) DESC, {', '.join(_get_tie_breaker_columns(events))}"
        visits = first_per_group(visits, "user_id, doc_id", sort_order, 1).drop("rank")
    return top_n_with_ties(visits, ["user_id"], order_by, n)


def select_seeds_by_criterion(
    events: DataFrame, n: int = N_SEEDS, criteria: Sequence[str] = SEED_CRITERIA
) -> DataFrame:
    """Select seeds for every ``criterion`` at once, along with the ``value`` used to rank them."""
    stack_args = ", ".join(
        f"'{criterion}', double({criterion})" for criterion in criteria
    )
    visits = events.filter("doc_id IS NOT NULL").selectExpr(
        *USER_ITEM_KEY,
        "event_id",
        f"stack({len(criteria)}, {stack_args}) AS (criterion, value)",
    )
    return top_n_with_ties(visits, ["criterion", "user_id"], "value", n)


def merge_seed_lists(seeds: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Concatenate the neighbour lists of each user's seeds, keeping each article's first occurrence.

    Seeds are ordered by rank, then ``event_id``, then position in the prepared log. Any number of
    seeds can tie, so each user's list is ranked with a distributed sort that can span many tasks.
    """
    neighbour_lists = neighbours.withColumnsRenamed(
        {"doc_id": "seed_doc_id", "neighbour_id": "doc_id"}
    )
    return (
        seeds.groupBy("user_id", expr("doc_id AS seed_doc_id"))
        .agg(F.min(struct("rank", *_get_tie_breaker_columns(seeds))).alias("turn"))
        .transform(skew_safe_join, neighbour_lists, "seed_doc_id")
        .groupBy(*USER_ITEM_KEY)
        .agg(expr("min(struct(turn, rank, seed_doc_id, cosine)) AS place"))
        .transform(number_within, ["user_id"], ["place"], "rank")
        .selectExpr(
            "user_id",
            "int(rank) AS rank",
            "doc_id",
            "place.seed_doc_id",
            "place.cosine",
        )
    )


def recommend_by_content(
    history: DataFrame,
    index: ContentIndex,
    n_seeds: int = N_SEEDS,
    n_neighbours: int = N_SIMILAR_ARTICLES,
    order_by: str = "event_time",
) -> DataFrame:
    """Recommend to each user in ``history`` the articles nearest to their seeds, seeds included."""
    seeds = materialize(select_seed_events(history, n_seeds, order_by))
    return merge_seed_lists(seeds, index.neighbours(n_neighbours, of=seeds))


def sweep_content_settings(
    train: DataFrame,
    test: DataFrame,
    index: ContentIndex,
    seed_counts: Sequence[int],
    neighbour_counts: Sequence[int],
    criteria: Sequence[str] = SEED_CRITERIA,
) -> DataFrame:
    """Compute mean click-through rate and recall on ``test`` for every parameter combination.

    Lists are computed only once, for the largest settings, since smaller settings yield subsets.
    """
    size_grid = [
        (seeds, neighbours) for seeds in seed_counts for neighbours in neighbour_counts
    ]
    param_columns = ["criterion", "n_seeds", "n_neighbours"]
    seeds = materialize(
        select_seeds_by_criterion(train, max(seed_counts), criteria)
        .groupBy("criterion", *USER_ITEM_KEY)
        .agg(expr("min(rank) AS seed_rank"))
        .transform(skew_safe_join, test.groupBy("user_id").count(), "user_id")
    )
    hits = get_distinct_reads(test).selectExpr(
        "user_id", "doc_id AS neighbour_id", "true AS hit"
    )
    metrics = (
        skew_safe_join(
            seeds, index.neighbours(max(neighbour_counts), of=seeds), "doc_id"
        )
        .join(hits, ["user_id", "neighbour_id"], "left")
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(str, size_grid))})) AS (n_seeds, n_neighbours)",
        )
        .filter("seed_rank <= n_seeds AND rank <= n_neighbours")
        .select(*param_columns, "user_id", "neighbour_id", "hit", "count")
        .distinct()
        .groupBy(*param_columns, "user_id")
        .agg(
            *exprs("count(hit) / count(*) AS ctr", "count(hit) / max(count) AS recall")
        )
        .groupBy(*param_columns)
        .agg(
            *exprs(
                "count(*) AS users",
                "avg(ctr) AS mean_ctr",
                "avg(recall) AS mean_recall",
            )
        )
    )
    param_values = zip(
        *((criterion, *sizes) for criterion in criteria for sizes in size_grid)
    )
    return fill_missing_groups(
        metrics, dict(zip(param_columns, param_values)), ["users"]
    ).withColumn("f1", harmonic_mean("mean_ctr", "mean_recall"))


def _get_tie_breaker_columns(events: DataFrame) -> list[str]:
    """Return the columns that break ties between events.

    A redelivered event may reference two different articles, and only ``seq`` can order them.
    """
    return ["event_id", "seq"] if "seq" in events.columns else ["event_id"]
