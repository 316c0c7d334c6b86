"""Linear next-value models on lag windows, fitted per series.

Squared loss and its gradient depend on the data only through a handful of
sums: n, sum y, sum y^2, sum x, sum x*y and sum x x^T. One Spark aggregation
computes these moments per series (partial aggregation on the map side, one
small row per series after the shuffle). Loss grids, full-batch and
mini-batch descent and least squares then run on those rows, so a
1,000-step descent reads the windows once instead of 1,000 times.

Only online descent, which updates after every single window, has to walk
each series' windows in order; it runs per series in ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

P = 6
XS = [f"x{m}" for m in range(P)]
WS = [f"w{m}" for m in range(P)]

# Start values, rates and step count of the hand-written descent.
BATCH_START_B = -0.08542942192781317
BATCH_START_W = [-0.33030855334867937, 0.05388424505307146, 0.5966401292268716,
                 -0.6020419118650027, -0.28417190443282037, 1.3284417881100619]
MINIBATCH_START_B = -0.08287711928778152
MINIBATCH_START_W = [0.2336750995700671, 0.0011688047729486227, -0.07906800252618741,
                     -0.2912006071443291, 0.23385921935943532, 0.8659526367683459]
RATE_W = 1e-10
RATE_B = 1e-9
STEPS = 1000
BATCH_SIZE = 200

# The 35 x 35 search grid: bias b_i = -0.0855 + 0.005 i, and weight vector j
# = (v_6j .. v_6j+5) with v_k = -0.07695 + 0.0005 k, for i, j = 0..34.
GRID_N = 35
GRID_B0, GRID_B_STEP = -0.0855, 0.005
GRID_V0, GRID_V_STEP = -0.07695, 0.0005


def moment_columns() -> list[str]:
    cols = ["n", "sy", "syy"] + [f"sx{m}" for m in range(P)] + [f"sxy{m}" for m in range(P)]
    cols += [f"sxx{a}{b}" for a in range(P) for b in range(P)]
    return cols


def moments(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Sufficient statistics of squared loss, one row per key group."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"),
            F.sum(F.col("y") * F.col("y")).alias("syy")]
    aggs += [F.sum(f"x{m}").alias(f"sx{m}") for m in range(P)]
    aggs += [F.sum(F.col(f"x{m}") * F.col("y")).alias(f"sxy{m}") for m in range(P)]
    aggs += [F.sum(F.col(f"x{a}") * F.col(f"x{b}")).alias(f"sxx{a}{b}")
             for a in range(P) for b in range(P)]
    return windows.groupBy(*keys).agg(*aggs)


def _mean_loss_expr(b, w) -> F.Column:
    """Mean squared residual of (b, w) from moment columns; b and w are
    Columns or numbers."""
    b = F.lit(b) if not isinstance(b, F.Column) else b
    w = [F.lit(v) if not isinstance(v, F.Column) else v for v in w]
    total = F.col("syy") - 2 * b * F.col("sy") + F.col("n") * b * b
    for m in range(P):
        total = total - 2 * w[m] * F.col(f"sxy{m}") + 2 * b * w[m] * F.col(f"sx{m}")
        for k in range(P):
            total = total + w[m] * w[k] * F.col(f"sxx{m}{k}")
    return total / F.col("n")


def loss_surface(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Training loss over the 35 x 35 (bias, weight vector) grid per series,
    with ``best`` on the lowest loss (ties to lower i, then j).

    The 1,225 candidates are generated from the moment row of each series, so
    the work is series x candidates, independent of the number of windows.
    """
    mom = moments(windows, keys)
    c = F.explode(F.sequence(F.lit(0), F.lit(GRID_N * GRID_N - 1))).alias("_c")
    grid = mom.select(*keys, *moment_columns(), c)
    i = (F.col("_c") / GRID_N).cast("int")
    j = (F.col("_c") % GRID_N).cast("int")
    grid = grid.withColumn("i", i).withColumn("j", j)
    b = F.lit(GRID_B0) + F.lit(GRID_B_STEP) * F.col("i")
    w = [F.lit(GRID_V0) + F.lit(GRID_V_STEP) * (F.col("j") * P + m) for m in range(P)]
    scored = grid.select(*keys, "i", "j", b.alias("b"), _mean_loss_expr(b, w).alias("loss"))
    rank = Window.partitionBy(*keys).orderBy("loss", "i", "j")
    return (scored.withColumn("best", F.row_number().over(rank) == 1))


def _unpack(row: pd.Series):
    n = float(row["n"])
    sy, syy = float(row["sy"]), float(row["syy"])
    sx = np.array([row[f"sx{m}"] for m in range(P)], dtype=float)
    sxy = np.array([row[f"sxy{m}"] for m in range(P)], dtype=float)
    sxx = np.array([[row[f"sxx{a}{b}"] for b in range(P)] for a in range(P)], dtype=float)
    return n, sy, syy, sx, sxy, sxx


def _loss(n, sy, syy, sx, sxy, sxx, b, w) -> float:
    total = syy - 2 * b * sy + n * b * b - 2 * w @ sxy + 2 * b * (w @ sx) + w @ sxx @ w
    return total / n


def _gradients(n, sy, sx, sxy, sxx, b, w):
    """Summed (not averaged) gradients of squared loss over the windows."""
    gb = -2.0 * (sy - n * b - w @ sx)
    gw = -2.0 * (sxy - b * sx - sxx @ w)
    return gb, gw


def descend(mom_total, batches, start_b, start_w, steps=STEPS, rate_w=RATE_W,
            rate_b=RATE_B, carry=0):
    """Gradient descent on moment tuples. ``batches`` is a list of moment
    tuples used in rotation (one entry means full batch); the loss history
    is always over ``mom_total``. Returns a list of (step, b, w, loss)."""
    n, sy, syy, sx, sxy, sxx = mom_total
    b, w = float(start_b), np.array(start_w, dtype=float)
    history = [(0, b, w.copy(), _loss(n, sy, syy, sx, sxy, sxx, b, w))]
    gw_prev = np.zeros(P)
    for s in range(1, steps + 1):
        bn, bsy, _, bsx, bsxy, bsxx = batches[(s - 1) % len(batches)]
        gb, gw = _gradients(bn, bsy, bsx, bsxy, bsxx, b, w)
        if carry:
            gw = gw + gw_prev
            gw_prev = gw
        b = b - rate_b * gb
        w = w - rate_w * gw
        history.append((s, b, w.copy(), _loss(n, sy, syy, sx, sxy, sxx, b, w)))
    return history


def _history_schema(keys_schema: list[T.StructField], with_best: bool) -> T.StructType:
    fields = list(keys_schema) + [T.StructField("step", T.IntegerType()),
                                  T.StructField("b", T.DoubleType())]
    fields += [T.StructField(c, T.DoubleType()) for c in WS]
    fields += [T.StructField("loss", T.DoubleType())]
    if with_best:
        fields.append(T.StructField("best", T.BooleanType()))
    return T.StructType(fields)


def batch_descent(windows: DataFrame, keys: list[str], start_b=BATCH_START_B,
                  start_w=BATCH_START_W, steps=STEPS, rate_w=RATE_W, rate_b=RATE_B,
                  carry: int = 0) -> DataFrame:
    """Full-batch descent per series with summed gradients and separate
    rates for bias and weights. One row per (series, step 0..steps); ``best``
    marks the lowest loss among steps 1..steps, earliest on ties. With
    ``carry=1`` each step's weight gradient adds the previous one."""
    mom = moments(windows, keys)
    key_fields = [f for f in windows.schema.fields if f.name in keys]
    schema = _history_schema(key_fields, with_best=True)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        m = _unpack(row)
        hist = descend(m, [m], start_b, start_w, steps, rate_w, rate_b, carry)
        losses = np.array([h[3] for h in hist])
        best = 1 + int(np.argmin(losses[1:])) if len(hist) > 1 else 0
        out = {k: [row[k]] * len(hist) for k in keys}
        out["step"] = [h[0] for h in hist]
        out["b"] = [h[1] for h in hist]
        for i, c in enumerate(WS):
            out[c] = [h[2][i] for h in hist]
        out["loss"] = losses
        out["best"] = [h[0] == best for h in hist]
        return pd.DataFrame(out)

    return mom.groupBy(*keys).applyInPandas(run, schema)


def minibatch_descent(windows: DataFrame, keys: list[str], ts: str = "ts",
                      start_b=MINIBATCH_START_B, start_w=MINIBATCH_START_W,
                      steps=STEPS, batch_size=BATCH_SIZE, rate_w=RATE_W,
                      rate_b=RATE_B) -> DataFrame:
    """Mini-batch descent per series: windows are numbered by time and cut
    into batches of ``batch_size``; step s uses batch (s-1) mod n_batches.
    Loss is over all windows. Moments are taken per batch, so the data is
    still read once."""
    idx = F.row_number().over(Window.partitionBy(*keys).orderBy(ts)) - 1
    batched = windows.withColumn("_batch", (idx / batch_size).cast("int"))
    mom = moments(batched, keys + ["_batch"])
    key_fields = [f for f in windows.schema.fields if f.name in keys]
    schema = _history_schema(key_fields, with_best=False)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_batch")
        batches = [_unpack(r) for _, r in pdf.iterrows()]
        total = tuple(sum(parts) for parts in zip(*batches))
        hist = descend(total, batches, start_b, start_w, steps, rate_w, rate_b, 0)
        first = pdf.iloc[0]
        out = {k: [first[k]] * len(hist) for k in keys}
        out["step"] = [h[0] for h in hist]
        out["b"] = [h[1] for h in hist]
        for i, c in enumerate(WS):
            out[c] = [h[2][i] for h in hist]
        out["loss"] = [h[3] for h in hist]
        return pd.DataFrame(out)

    return mom.groupBy(*keys).applyInPandas(run, schema)


def online_descent(train_windows: DataFrame, keys: list[str], ts: str = "ts",
                   start_b=MINIBATCH_START_B, start_w=MINIBATCH_START_W,
                   rate_w=RATE_W, rate_b=RATE_B) -> DataFrame:
    """One update per window, in time order, one pass per series.

    The update after each window depends on the previous one, so a series
    is walked sequentially inside one task; series run in parallel. A
    series holds at most one window per hour of its time range, which
    bounds the group. Returns one row per series: n and final b, w0..w5.
    """
    key_fields = [f for f in train_windows.schema.fields if f.name in keys]
    schema = T.StructType(list(key_fields) + [T.StructField("n", T.LongType()),
                                              T.StructField("b", T.DoubleType())]
                          + [T.StructField(c, T.DoubleType()) for c in WS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf[XS].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        b, w = float(start_b), np.array(start_w, dtype=float)
        for t in range(len(y)):
            r = y[t] - b - float(w @ x[t])
            b = b - rate_b * (-2.0 * r)
            w = w - rate_w * (-2.0 * r * x[t])
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["n"] = [len(y)]
        out["b"] = [b]
        for i, c in enumerate(WS):
            out[c] = [w[i]]
        return pd.DataFrame(out)

    return (train_windows.select(*keys, ts, *XS, "y")
            .groupBy(*keys).applyInPandas(run, schema))


def least_squares(train_windows: DataFrame, keys: list[str], min_windows: int = 7) -> DataFrame:
    """Ordinary least squares of y on the lags with an intercept, per series,
    from the normal equations of the moment row. Series with fewer than
    ``min_windows`` windows are skipped. A singular system takes the
    minimum-norm solution."""
    mom = moments(train_windows, keys).where(F.col("n") >= min_windows)
    key_fields = [f for f in train_windows.schema.fields if f.name in keys]
    schema = T.StructType(list(key_fields) + [T.StructField("b", T.DoubleType())]
                          + [T.StructField(c, T.DoubleType()) for c in WS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            n, sy, _, sx, sxy, sxx = _unpack(r)
            a = np.empty((P + 1, P + 1))
            a[0, 0] = n
            a[0, 1:] = sx
            a[1:, 0] = sx
            a[1:, 1:] = sxx
            rhs = np.concatenate([[sy], sxy])
            theta = np.linalg.lstsq(a, rhs, rcond=None)[0]
            rows.append([r[k] for k in keys] + list(theta))
        return pd.DataFrame(rows, columns=keys + ["b"] + WS)

    return mom.groupBy(*keys).applyInPandas(run, schema)


def mean_squared_error_of(params: DataFrame, windows: DataFrame, keys: list[str],
                          split_col: str = "split") -> DataFrame:
    """Mean squared residual of per-series parameters on each split's
    windows, one row per (series, split), from the split's moments."""
    mom = moments(windows, keys + [split_col])
    joined = mom.join(params, on=keys)
    return joined.select(*keys, split_col, F.col("n"),
                         _mean_loss_expr(F.col("b"), [F.col(c) for c in WS]).alias("mse"))


def predict(windows: DataFrame, params: DataFrame, keys: list[str]) -> DataFrame:
    """Bias plus dot product of each window with its series' weights."""
    pred = F.col("b")
    for m in range(P):
        pred = pred + F.col(WS[m]) * F.col(XS[m])
    return windows.join(params, on=keys).withColumn("pred", pred)


def forecast_ahead(starts: DataFrame, params: DataFrame, keys: list[str], steps: int) -> DataFrame:
    """``starts`` (the latest lags of a series as x0.., oldest first) with
    ``forecasts``: the next ``steps`` values. Each forecast is the newest lag of
    the next one. Starts of series without parameters are left out."""
    value = lambda past: sum((F.col(w) * F.element_at(past, m - P) for m, w in enumerate(WS)), F.col("b"))
    known = F.array(*XS)
    line = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), known, lambda past, _: F.concat(past, F.array(value(past))))
    return (starts.join(params.select(*keys, "b", *WS), on=keys)
            .withColumn("forecasts", F.slice(line, P + 1, steps)).drop("b", *WS))
