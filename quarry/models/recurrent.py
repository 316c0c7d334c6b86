"""Scoring word-id sequences with trained recurrent networks.

A network comes as a table of matrix rows. Its size is fixed by its layers and
does not depend on the data to score, so each task holds the whole network and
steps through many sequences at once, one matrix product per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 512
# Rows that a network may have; more would not fit a task.
MAX_WEIGHT_ROWS = 1_000_000


def load_network(weights: DataFrame, network: str) -> tuple[dict[str, np.ndarray], list[str]]:
    """(matrix per layer, word per embedding row) of the newest model of a kind."""
    own = weights.where(F.col("network") == network)
    newest = own.agg(F.max("model_id")).first()[0]
    rows = own.where(F.col("model_id") == newest).select("layer", "position", "word", "weights").limit(MAX_WEIGHT_ROWS + 1).collect()
    if not rows or len(rows) > MAX_WEIGHT_ROWS:
        raise ValueError(f"a {network} network needs 1 to {MAX_WEIGHT_ROWS} weight rows")
    rows.sort(key=lambda r: (r["layer"], r["position"]))
    layers = {name: np.array([r["weights"] for r in rows if r["layer"] == name]) for name in {r["layer"] for r in rows}}
    return layers, [r["word"] for r in rows if r["layer"] == "embedding"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def simple_states(layers: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """The last state of a simple recurrent network for each sequence."""
    inputs = layers["embedding"] @ layers["input"] + layers["state_bias"]
    state = np.zeros((len(ids), len(layers["state"])))
    for step in ids.T:
        state = np.tanh(inputs[step] + state @ layers["state"])
    return state


def gated_states(layers: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """The last state of a long short-term memory network for each sequence."""
    inputs = layers["embedding"] @ layers["input"] + layers["state_bias"]
    state = memory = np.zeros((len(ids), len(layers["state"])))
    for step in ids.T:
        enter, keep, new, show = np.split(inputs[step] + state @ layers["state"], 4, axis=1)
        memory = _sigmoid(keep) * memory + _sigmoid(enter) * np.tanh(new)
        state = _sigmoid(show) * np.tanh(memory)
    return state


def score(df: DataFrame, id_col: str, words: Column, length: int, layers: dict[str, np.ndarray],
          vocabulary: list[str], states: Callable[[dict, np.ndarray], np.ndarray]) -> DataFrame:
    """(id, prob) per row. Unknown words are dropped; a sequence is padded with
    zeros on the left or cut to its last ``length`` ids."""
    shared = df.sparkSession.sparkContext.broadcast((layers, {w: i for i, w in enumerate(vocabulary) if w}))
    kind = dict(df.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, place = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = np.zeros((part.num_rows, length), np.int64)
                for row, text in enumerate(part.column("words").to_pylist()):
                    known = [place[w] for w in text if w in place][-length:]
                    if known:
                        ids[row, -len(known):] = known
                dense = np.maximum(0, states(own, ids) @ own["dense"] + own["dense_bias"])
                prob = _sigmoid(dense @ own["output"] + own["output_bias"])[:, 0]
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(prob)], names=[id_col, "prob"])

    return df.select(id_col, words.alias("words")).mapInArrow(run, f"`{id_col}` {kind}, prob double")
