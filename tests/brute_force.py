"""Brute-force reference implementations of the models, evaluated one row or sequence at a time."""

import math
import re

import numpy as np

from chalkline.columns import COHORT_KEY, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.support import query


def table(data_dir: str, table_name: str) -> list[dict]:
    """Return a table's rows ordered by ID."""
    return query(data_dir, f"SELECT * FROM {table_name} ORDER BY 1").to_pylist()


def number(value) -> float | None:
    if isinstance(value, str):
        text = value.strip(" \t\r\n")
        value = (
            text
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.A)
            else None
        )
    return float(value) if value is not None and math.isfinite(float(value)) else None


def target(row: dict) -> float | None:
    return number(re.sub("[<>]", "", row["pct_ccr"] or ""))


def get_latest_cohort_rows(history: list[dict], year: int) -> dict[tuple, dict]:
    """Return each cohort's last row with a non-null target in ``year``, skipping null keys."""
    rows = (
        row for row in history if row["school_year"] == year and target(row) is not None
    )
    latest_by_cohort = {tuple(row[name] for name in COHORT_KEY): row for row in rows}
    return {key: row for key, row in latest_by_cohort.items() if None not in key}


class ReferenceModel:
    """NumPy reference LSTM built from a ``saved_models`` row."""

    def __init__(self, row: dict):
        self.row = row
        self.layers = [
            [
                np.reshape(row[f"{layer}_{part}"], (256, -1))
                for part in ("input", "hidden", "bias")
            ]
            for layer in ("l1", "l2")
        ]

    def features(self, row: dict | None) -> list[float]:
        if row is None:
            return [0.0] * 13
        numeric_values = [number(row[name]) for name in NUMERIC_FEATURES]
        values = [
            self.row["x_mean"][i] if x is None else x
            for i, x in enumerate(numeric_values)
        ]
        for name in CATEGORICAL_FEATURES:
            label = row[name] or ""
            values.append([*self.row[f"{name}_labels"], label].index(label))
        return values

    def output(self, timesteps) -> float:
        hidden = np.zeros((2, 64))
        cells = np.zeros((2, 64))
        for timestep in timesteps:
            x = (np.array(timestep) - self.row["x_mean"]) / self.row["x_std"]
            for layer, (w_input, w_hidden, bias) in enumerate(self.layers):
                i, f, g, o = np.split(
                    w_input @ x + w_hidden @ hidden[layer] + bias[:, 0], 4
                )
                cells[layer] = _sigmoid(f) * cells[layer] + _sigmoid(i) * np.tanh(g)
                x = hidden[layer] = _sigmoid(o) * np.tanh(cells[layer])
        scaled = hidden[1] @ self.row["out_weights"] + self.row["out_bias"]
        return float(scaled * self.row["y_std"] + self.row["y_mean"])

    def predict(self, *rows: dict | None) -> float:
        return self.output([self.features(row) for row in rows])

    def cohort_scores(self, history: list[dict]) -> list[tuple]:
        scores = []
        for key, row in get_latest_cohort_rows(history, 2024).items():
            predicted = self.predict(row)
            scores.append((*key, target(row), predicted, target(row) - predicted))
        return scores

    def request_answers(self, requests: list[dict]) -> list[tuple]:
        responses = {}
        for row in requests:
            num_missing = sum(number(row[name]) is None for name in NUMERIC_FEATURES)
            num_unseen = sum(
                (row[n] or "") not in self.row[f"{n}_labels"]
                for n in CATEGORICAL_FEATURES
            )
            responses[row["request_id"]] = (
                row["request_id"],
                self.predict(row),
                num_missing,
                num_unseen,
            )
        return list(responses.values())


def load_latest_model(data_dir: str) -> ReferenceModel:
    return ReferenceModel(table(data_dir, "saved_models")[-1])


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def _sigmoid(values):
    return np.exp(-np.logaddexp(0, -values))
