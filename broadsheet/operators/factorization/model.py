"""Matrix factorization model with a latent factor vector and a bias per user and item."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size

from broadsheet.functions.vectors import dot, seeded_random_vector
from broadsheet.operators.interactions import explode_sides
from broadsheet.operators.joins import skew_safe_join, spread

N_FACTORS = 40
SEED = 42


@dataclass(frozen=True)
class FactorModel:
    """Model parameters and their training settings.

    ``rows`` has the columns ``side`` ('user' or 'item'), ``id``, ``factors`` and ``bias``.
    """

    rows: DataFrame
    global_bias: float | None = 0.0
    settings: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, user_factors: DataFrame, item_factors: DataFrame) -> "FactorModel":
        """Build a model from factor tables keyed by ``user_id`` and ``doc_id`` respectively."""
        return cls(
            user_factors.selectExpr(
                "'user' AS side", "user_id AS id", "factors", "bias"
            ).union(item_factors.selectExpr("'item'", "doc_id", "factors", "bias"))
        )

    @property
    def users(self) -> DataFrame:
        """The ``id``, ``factors`` and ``bias`` of each user."""
        return self.rows.filter("side = 'user'").select("id", "factors", "bias")

    @property
    def items(self) -> DataFrame:
        """The ``id``, ``factors`` and ``bias`` of each item."""
        return self.rows.filter("side = 'item'").select("id", "factors", "bias")

    def report(self) -> DataFrame:
        """Return the model rows with a ``global_bias`` column added."""
        return self.rows.withColumn("global_bias", lit(self.global_bias).cast("double"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``score`` (the dot product) and ``biased_score`` (plus user, item and global bias).

        Both are null if the pair's user or item is not in the model.
        """
        total_bias = expr("user_bias + item_bias") + lit(self.global_bias)
        return (
            join_factors(pairs, self.rows)
            .withColumn("score", dot("user_factors", "item_factors"))
            .select(
                *pairs.columns,
                "score",
                (col("score") + total_bias).alias("biased_score"),
            )
        )


def join_factors(pairs: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Left join each pair to its user and item model columns, prefixed ``user_`` and ``item_``."""
    value_columns = [
        column for column in model_rows.columns if column not in ("side", "id")
    ]
    for side, join_key in (("user", "user_id"), ("item", "doc_id")):
        prefixed_columns = (f"{column} AS {side}_{column}" for column in value_columns)
        side_rows = model_rows.filter(f"side = '{side}'").selectExpr(
            f"id AS {join_key}", *prefixed_columns
        )
        pairs = skew_safe_join(pairs, side_rows, join_key, "left")
    return pairs


def initialize_model(
    interactions: DataFrame, n_factors: int = N_FACTORS, seed: int = SEED
) -> FactorModel:
    """Initialize a model with uniform random factors in [0, 1) and zero biases.

    The result is deterministic regardless of partitioning or task retries.
    """
    initial_values = {
        "factors": seeded_random_vector("side", "id", n_factors, seed),
        "bias": lit(0.0),
    }
    return FactorModel(
        spread(explode_sides(interactions).distinct(), "id").withColumns(initial_values)
    )


def get_factor_count(vectors: DataFrame, default: int = N_FACTORS) -> int:
    """Return the length of the ``factors`` vectors, or ``default`` if the table is empty."""
    first_row = vectors.select(size("factors")).first()
    return first_row[0] if first_row else default
