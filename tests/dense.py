"""Brute-force reference implementations of the factor models, using dense NumPy matrices."""

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from broadsheet.queries.steps_sql import HOLDOUT_CTES
from tests.helpers import run_sql


def compute_hashed_factors(side: str, ids: list[str], n_factors: int) -> np.ndarray:
    def hash_component(key: str, f: int) -> float:
        return (
            int(hashlib.md5(f"42:{side}:{key}:{f}".encode()).hexdigest()[:8], 16)
            / 2**32
        )

    return np.array(
        [[hash_component(key, f) for f in range(n_factors)] for key in ids]
    ).reshape(-1, n_factors)


def read_stored_vectors(data_dir: str, table: str) -> dict[str, np.ndarray]:
    rows = run_sql(data_dir, f"FROM {table}")
    return dict(zip(rows[0].to_pylist(), map(np.array, rows["factors"].to_pylist())))


class Matrix:
    """Dense matrix of ``(user, article, rating)`` training entries, with an optional test set."""

    def __init__(self, train: list[tuple], test: list[tuple] = ()):
        self.users = sorted({entry[0] for entry in train})
        self.items = sorted({entry[1] for entry in train})
        user_index, item_index = (
            {key: i for i, key in enumerate(ids)} for ids in (self.users, self.items)
        )
        self.train, self.test = np.zeros((2, len(user_index), len(item_index)))
        for user, item, rating in train:
            self.train[user_index[user], item_index[item]] = rating
        for user, item, rating in test:
            if user in user_index and item in item_index:
                self.test[user_index[user], item_index[item]] = rating
        self.returning = sorted(
            {user_index[entry[0]] for entry in test if entry[0] in user_index}
        )

    @classmethod
    def of_site(cls, data_dir: str) -> "Matrix":
        train, test = (
            run_sql(data_dir, f"WITH {HOLDOUT_CTES} SELECT *, 1 FROM {split}")
            .to_pydict()
            .values()
            for split in ("train", "test")
        )
        return cls(list(zip(*train)), list(zip(*test)))

    def als_steps(
        self, y: np.ndarray, user_reg=0.001, item_reg=0.001
    ) -> Iterator[tuple]:
        identity = np.eye(y.shape[1])
        while True:
            x = np.linalg.solve(y.T @ y + user_reg * identity, y.T @ self.train.T).T
            y = np.linalg.solve(x.T @ x + item_reg * identity, x.T @ self.train).T
            yield x, y

    def als(self, init: int | np.ndarray, n_iter: int, *reg_params: float) -> tuple:
        y = (
            compute_hashed_factors("item", self.items, init)
            if isinstance(init, int)
            else init
        )
        return next(islice(self.als_steps(y, *reg_params), n_iter - 1, None))

    def errors(self, x: np.ndarray, y: np.ndarray) -> dict:
        def mse(ratings: np.ndarray) -> float | None:
            rows, columns = ratings.nonzero()
            squared_errors = (
                ratings[rows, columns] - (x[rows] * y[columns]).sum(axis=1)
            ) ** 2
            return squared_errors.mean() if len(squared_errors) else None

        return {"train_mse": mse(self.train), "test_mse": mse(self.test)}

    def grid(self, factor_counts, reg_params, iteration_counts) -> pa.Table:
        rows = []
        initial_factors = compute_hashed_factors("item", self.items, max(factor_counts))
        for n_factors in factor_counts:
            for reg in reg_params:
                steps = islice(
                    self.als_steps(initial_factors[:, :n_factors], reg, reg),
                    max(iteration_counts),
                )
                rows += [
                    {
                        "n_factors": n_factors,
                        "reg": reg,
                        "n_iter": n_iter,
                        **self.errors(x, y),
                    }
                    for n_iter, (x, y) in enumerate(steps, start=1)
                    if n_iter in iteration_counts
                ]
        best = min(rows, key=lambda row: round(row["test_mse"] or 0, 9))
        return pa.Table.from_pylist([{**row, "is_best": row is best} for row in rows])

    def factor_rows(self, x: np.ndarray, y: np.ndarray) -> pa.Table:
        sides = ["user"] * len(x) + ["item"] * len(y)
        return pa.table(
            {"side": sides, "id": self.users + self.items, "factors": [*x, *y]}
        )

    def best_unread(self, scores: np.ndarray, n: int = 20) -> pa.Table:
        rows = []
        for u in self.returning:
            unread = np.flatnonzero(self.train[u] == 0)
            top_items = unread[
                np.argsort(-scores[u, unread].round(9), kind="stable")[:n]
            ]
            rows += [
                (self.users[u], r, self.items[i], scores[u, i])
                for r, i in enumerate(top_items, 1)
            ]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table(
            list(map(pa.array, columns)), ["user_id", "rank", "doc_id", "score"]
        )

    def report(self, scores: np.ndarray) -> dict:
        predicted = scores[self.returning].round(9) >= 0.1
        actual = self.train[self.returning] > 0
        tp = (predicted & actual).sum(1)
        n_predicted = predicted.sum(1)
        n_actual = actual.sum(1)

        def mean_or_none(values: np.ndarray) -> float | None:
            return values.mean() if len(values) else None

        return {
            "users": len(tp),
            "recommendations": int(np.minimum(20, len(self.items) - n_actual).sum()),
            "mean_recall": mean_or_none(tp / n_actual),
            "mean_error": mean_or_none(
                1 - tp[n_predicted > 0] / n_predicted[n_predicted > 0]
            ),
            "mean_f1": mean_or_none(2 * tp / (n_predicted + n_actual)),
        }
