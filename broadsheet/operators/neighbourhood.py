"""User-based and item-based collaborative filtering with cosine similarity."""

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from broadsheet.functions.scores import order_by_score_sql
from broadsheet.functions.sql import exprs
from broadsheet.operators.graph_refinement import (
    TARGET_RECALL,
    RefinementResult,
    refine_neighbours,
)
from broadsheet.operators.interactions import (
    USER_ITEM_KEY,
    explode_sides,
    with_default_rating,
)
from broadsheet.operators.joins import skew_safe_join, spread, translate
from broadsheet.operators.ordering import first_per_group, with_monotonic_id
from broadsheet.operators.sparse_join import APPROXIMATE_SHARE, Limits, SparseJoin
from broadsheet.operators.walks import compute_three_hop_sums
from broadsheet.workspace import materialize

Kind = Literal["user", "item"]

KINDS: tuple[Kind, ...] = ("user", "item")
ID_COLUMN = {"user": "user_id", "item": "doc_id"}
OTHER_SIDE = {"user": "item", "item": "user"}
DEFAULT_NEIGHBOURS = 50
DEFAULT_LIST_LENGTH = 20
# Shuffling one lookup row costs about as much as shuffling this many encoded ids in an array.
CODES_PER_LOOKUP = 5


class Neighbourhood:
    """Nearest-neighbour model that computes similarities, predictions and recommendations.

    ``interactions`` is the training data, with one row per ``user_id`` and ``doc_id`` and an
    optional positive ``rating``. ``kind`` selects whether users or items are compared. Ids are
    encoded internally as order-preserving integers, which keeps the large pair tables narrow and
    breaks ties the same way as the original ids.

    If ``recall`` is below 1, top-``k`` neighbour lists and predictions use graph refinement.
    """

    def __init__(
        self, interactions: DataFrame, limits: Limits = Limits(), recall: float = 1.0
    ):
        # A zero rating is treated as missing; a negative one would invalidate the pruning bounds.
        rating_filter = (
            "IF(rating < 0, raise_error('Ratings must not be negative'), rating > 0)"
        )
        interactions = with_default_rating(interactions).filter(rating_filter)
        nodes = (
            explode_sides(interactions, "rating")
            .groupBy("side", "id")
            .agg(*exprs("count(*) AS degree", "sqrt(sum(rating * rating)) AS norm"))
        )
        self._limits, self._recall = limits, recall
        self._nodes = with_monotonic_id(nodes, ["side", "id"], "code")
        self._cells = materialize(
            self._encode(interactions.select(*USER_ITEM_KEY, "rating"), "left").drop(
                *USER_ITEM_KEY
            )
        )

    def similar_pairs(self, kind: Kind, min_cosine: float = 0.0) -> DataFrame:
        """Return unique pairs, lower id first, with a positive ``cosine`` >= ``min_cosine``."""
        vectors = self._vectors(kind)
        sparse_join = SparseJoin(vectors, vectors, limits=self._limits)
        if min_cosine > 0:
            return self._decode_pairs(sparse_join.pairs(min_cosine, "src < dst"), kind)
        # Without a threshold there are too many pairs to shuffle, so decode ids inside the tiles.
        id_lookup = self._side(kind).selectExpr("code AS id", "id AS name")
        id_exprs = f"src_name AS {ID_COLUMN[kind]}", "dst_name AS neighbour_id"
        pairs = sparse_join.pairs(min_cosine, "src < dst", id_lookup)
        return pairs.selectExpr("shared", *id_exprs, "least(score, 1D) AS cosine")

    def estimate_similar_pairs(
        self,
        kind: Kind,
        min_cosine: float,
        max_error: float = 0.1,
        confidence: float = 0.995,
        seed: int = 42,
    ) -> DataFrame:
        """Approximate ``similar_pairs`` by sampling, to within ``max_error`` for click data.

        With oversampling factor s, a vector of n entries keeps about sqrt(s * n) of them, or all
        if n <= s. Sampled entries are scaled up, so ``cosine`` estimates are unbiased, with a
        variance of at most cosine / s (Zadeh and Carlsson 2013). s is the smallest value that
        meets the error bound at the given ``confidence``.
        """
        oversampling = (NormalDist().inv_cdf((1 + confidence) / 2) / max_error) ** 2
        sample_rate = f"least(1, sqrt({oversampling}D / {kind}_degree))"
        uniform_hash = (
            f"pmod(xxhash64({seed}, user_code, item_code), {2**32}) / {2**32}"
        )
        vectors = self._vectors(
            kind,
            self._cells.filter(f"{uniform_hash} < {sample_rate}"),
            f"rating / {sample_rate}",
        )
        pairs = SparseJoin(vectors, vectors, limits=self._limits).pairs(
            min_cosine, "src < dst"
        )
        return self._decode_pairs(pairs, kind).drop("shared")

    def neighbours(
        self, kind: Kind, k: int = DEFAULT_NEIGHBOURS, of: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each user or item, including itself.

        If ``of`` is given, only its users or items are queried.
        """
        return self._decode_pairs(self._nearest(kind, k, self._codes(kind, of)), kind)

    def approximate_neighbours(
        self,
        kind: Kind,
        k: int = DEFAULT_NEIGHBOURS,
        approximation_ratio: float = APPROXIMATE_SHARE,
    ) -> DataFrame:
        """Return ``k`` approximate nearest neighbours, excluding self-matches.

        Cosines are exact and, at each rank, at least ``approximation_ratio`` times the optimum.
        """
        vectors = self._vectors(kind)
        self_pairs = self._side(kind).selectExpr("code AS src", "code AS dst")
        nearest = SparseJoin(
            vectors, vectors, self_pairs, self._limits.for_estimates()
        ).top(k, approximation_ratio)
        return self._decode_pairs(nearest, kind)

    def refined_neighbours(
        self, kind: Kind, k: int = DEFAULT_NEIGHBOURS, recall: float = TARGET_RECALL
    ) -> RefinementResult:
        """Find ``k`` neighbours by graph refinement, excluding self-matches.

        Cosines are exact and ``recall`` is measured. This works even if no feature is rare.
        """
        result = refine_neighbours(self._vectors(kind), k, recall)
        return result._replace(nearest=self._decode_pairs(result.nearest, kind))

    def predict_top_k(
        self,
        kind: Kind,
        pairs: DataFrame,
        k_values: Sequence[int] = (DEFAULT_NEIGHBOURS,),
    ) -> DataFrame:
        """Score pairs by the similarity-weighted mean rating over the ``k`` nearest neighbours.

        Returns one row per pair and ``k`` in ``k_values``. Pairs with an unknown user or item are
        dropped.
        """
        code_col = f"{kind}_code"
        other_code_col = f"{OTHER_SIDE[kind]}_code"
        query_pairs = materialize(
            self._encode(pairs.select(*USER_ITEM_KEY)).select(
                *USER_ITEM_KEY, code_col, other_code_col
            )
        )
        query_codes = materialize(
            query_pairs.selectExpr(f"{code_col} AS id").distinct()
        )
        nearest = self._nearest(kind, max(k_values), query_codes)
        total_exprs = (
            f"sum(IF(rank <= {k}, score, 0)) AS total_{k}" for k in set(k_values)
        )
        neighbour_lists = materialize(
            spread(nearest, "src", grows_to=query_codes.count() * max(k_values))
            .groupBy(col("src").alias(code_col))
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(rank, dst, score))) AS nearest",
                    *total_exprs,
                )
            )
            .selectExpr("* EXCEPT (nearest)", "nearest.dst", "nearest.score")
        )
        # Exploding to one row per pair and neighbour dominates the cost, and few rows match a
        # rating. If the pair's other side has a low degree, drop non-matches before the shuffle.
        rated_lists = (
            self._cells.filter(
                f"{OTHER_SIDE[kind]}_degree <= {CODES_PER_LOOKUP * max(k_values)}"
            )
            .groupBy(other_code_col)
            .agg(collect_list(code_col).alias("rated"))
        )
        lookups = (
            skew_safe_join(
                query_pairs.select(code_col, other_code_col).distinct(),
                rated_lists,
                other_code_col,
                "left",
            )
            .transform(skew_safe_join, neighbour_lists, code_col)
            .selectExpr("*", "posexplode(arrays_zip(dst, score)) AS (place, neighbour)")
            .filter("rated IS NULL OR array_contains(rated, neighbour.dst)")
        )
        ratings = self._cells.selectExpr(f"{code_col} AS dst", other_code_col, "rating")
        estimated_rows = max(query_pairs.count() * max(k_values), ratings.count())
        lookups, ratings = (
            spread(df, "dst", other_code_col, grows_to=estimated_rows)
            for df in (
                lookups.select(code_col, other_code_col, "place", "neighbour.*"),
                ratings,
            )
        )
        weighted_sums = (
            lookups.join(ratings.hint("shuffle_hash"), ["dst", other_code_col])
            .groupBy(code_col, other_code_col)
            .agg(
                *exprs(
                    *(
                        f"sum(IF(place < {k}, score * rating, 0)) AS sum_{k}"
                        for k in set(k_values)
                    )
                )
            )
        )
        score_exprs = (
            f"struct({k} AS k, coalesce(sum_{k}, 0) / total_{k} AS score)"
            for k in k_values
        )
        return (
            skew_safe_join(
                query_pairs.distinct(), neighbour_lists.drop("dst", "score"), code_col
            )
            .join(weighted_sums, [code_col, other_code_col], "left")
            .selectExpr(*USER_ITEM_KEY, f"inline(array({', '.join(score_exprs)}))")
        )

    def predict_full(
        self, pairs: DataFrame, kinds: Sequence[Kind] = KINDS
    ) -> DataFrame:
        """Score pairs by the similarity-weighted mean rating over all users or all items.

        Returns ``user_score``, ``item_score`` or both, depending on ``kinds``. Pairs with an
        unknown user or item are dropped. No similarity matrix is built: the numerator is a sum
        over three-hop walks from the user to the item, and the denominator is the dot product of
        a vector with the sum of all vectors.
        """
        query_pairs = materialize(self._encode(pairs.select(*USER_ITEM_KEY)))
        join_keys = ["user_code", "item_code"]
        scored = query_pairs.join(
            compute_three_hop_sums(self._cells, query_pairs), join_keys, "left"
        )
        for kind in kinds:
            scored = skew_safe_join(scored, self._cosine_totals(kind), f"{kind}_code")
        # Cap scores at the maximum rating, which floating-point error could otherwise exceed.
        scored = scored.withColumn("ceiling", self._cells.agg(F.max("rating")).scalar())
        score_exprs = (
            f"least(coalesce(over_{kind}s, 0) / {kind}_norm / {kind}_total, ceiling) "
            f"AS {kind}_score"
            for kind in kinds
        )
        return scored.selectExpr(*USER_ITEM_KEY, *score_exprs)

    def recommend(
        self,
        kind: Kind,
        n: int = DEFAULT_LIST_LENGTH,
        k: int = DEFAULT_NEIGHBOURS,
        users: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top ``n`` unread articles by positive ``predict_top_k`` score."""
        user_codes = self._codes("user", users)
        neighbour_weights = materialize(
            self._nearest(kind, k, user_codes if kind == "user" else None).selectExpr(
                "src AS id",
                "dst AS feature",
                "score / sum(score) OVER (PARTITION BY src) AS weight",
            )
        )
        user_vectors = _filter_by_ids(
            self._cells.selectExpr(
                "user_code AS id", "item_code AS feature", "rating AS weight"
            ),
            user_codes,
        )
        item_vectors = self._cells.selectExpr(
            "item_code AS id", "user_code AS feature", "rating AS weight"
        )
        sources, targets = (
            (neighbour_weights, item_vectors)
            if kind == "user"
            else (user_vectors, neighbour_weights)
        )
        already_read = user_vectors.selectExpr("id AS src", "feature AS dst")
        return (
            SparseJoin(sources, targets, already_read, self._limits)
            .top(n)
            .transform(
                translate, "src", self._side("user").select("code", "id"), "user_id"
            )
            .transform(
                translate, "dst", self._side("item").select("code", "id"), "doc_id"
            )
            .select("user_id", "rank", "doc_id", "score")
        )

    def _side(self, kind: Kind) -> DataFrame:
        if kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
        return self._nodes.filter(f"side = '{kind}'")

    def _encode(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        for kind, id_col in ID_COLUMN.items():
            attr_exprs = (
                f"{attr} AS {kind}_{attr}" for attr in ("code", "degree", "norm")
            )
            nodes = self._side(kind).selectExpr(f"id AS {id_col}", *attr_exprs)
            pairs = skew_safe_join(pairs, nodes, id_col, how)
        return pairs

    def _codes(self, kind: Kind, df: DataFrame | None) -> DataFrame | None:
        if df is None:
            return None
        ids = df.selectExpr(f"{ID_COLUMN[kind]} AS id").distinct()
        return materialize(self._side(kind).join(ids, "id").selectExpr("code AS id"))

    def _decode_pairs(self, pairs: DataFrame, kind: Kind) -> DataFrame:
        id_lookup = self._side(kind).select("code", "id")
        return (
            pairs.transform(translate, "src", id_lookup, ID_COLUMN[kind])
            .transform(translate, "dst", id_lookup, "neighbour_id")
            .selectExpr("* EXCEPT (score)", "least(score, 1D) AS cosine")
        )

    def _vectors(
        self, kind: Kind, interactions: DataFrame | None = None, value: str = "rating"
    ) -> DataFrame:
        """Return the L2-normalized rows or columns of the user-item matrix."""
        return (self._cells if interactions is None else interactions).selectExpr(
            f"{kind}_code AS id",
            f"{OTHER_SIDE[kind]}_code AS feature",
            f"{value} / {kind}_norm AS weight",
        )

    def _nearest(self, kind: Kind, k: int, query_codes: DataFrame | None) -> DataFrame:
        vectors = self._vectors(kind)
        if self._recall >= 1:
            return SparseJoin(
                _filter_by_ids(vectors, query_codes), vectors, limits=self._limits
            ).top(k)
        neighbour_pairs = refine_neighbours(vectors, k, self._recall).nearest.select(
            "src", "dst", "score"
        )
        self_pairs = self._side(kind).selectExpr(
            "code AS id", "code AS dst", "1D AS score"
        )
        candidates = _filter_by_ids(
            self_pairs.union(neighbour_pairs), query_codes
        ).withColumnRenamed("id", "src")
        return first_per_group(candidates, "src", order_by_score_sql("score", "dst"), k)

    def _cosine_totals(self, kind: Kind) -> DataFrame:
        vectors = self._vectors(kind)
        feature_sums = vectors.groupBy("feature").agg(expr("sum(weight) AS centre"))
        return (
            skew_safe_join(vectors, feature_sums, "feature", "left")
            .groupBy(expr(f"id AS {kind}_code"))
            .agg(expr(f"sum(weight * centre) AS {kind}_total"))
        )


def _filter_by_ids(vectors: DataFrame, ids: DataFrame | None) -> DataFrame:
    return (
        vectors
        if ids is None
        else materialize(skew_safe_join(vectors, ids, "id", "left_semi"))
    )
