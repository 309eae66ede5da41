"""Per-key state functions for ``applyInPandasWithState`` (append mode, no timeout).

Spark hands each function one key's new rows of a micro-batch (in chunks, in no
particular order) and the key's stored state. Each function sorts the rows by
their log position, folds them into the state with numpy, emits one
row per input row, and stores the new state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship these functions to Python workers by value: the workers then need only
# numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _collect(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


# Votes: state (color, last_seq); rows (seq, user, color) -> deltas.
VOTE_STATE = "color string, last_seq long"
DELTA_OUT = "seq long, user string, sub int, color string, delta int"


def vote_changes(key, chunks, state):
    rows = _collect(chunks)
    if rows.empty:
        return
    color, last_seq = state.get if state.exists else (None, None)
    seq = rows["seq"].to_numpy(dtype="int64")
    order = np.argsort(seq, kind="stable")
    seq = seq[order]
    new = rows["color"].to_numpy(dtype=object)[order]
    if last_seq is not None:
        # A late vote changes no count, but its color has received a vote and needs a row.
        late = seq <= last_seq
        if late.any():
            yield pd.DataFrame({"seq": seq[late], "user": key[0], "sub": np.int32(1), "color": new[late], "delta": np.int32(0)})
        seq, new = seq[~late], new[~late]
    if len(seq) == 0:
        return
    previous = np.concatenate([np.array([color], dtype=object), new[:-1]])
    retract = np.flatnonzero(np.array([p is not None for p in previous]))
    state.update((str(new[-1]), int(seq[-1])))
    yield pd.DataFrame(
        {
            "seq": np.concatenate([seq[retract], seq]),
            "user": key[0],
            "sub": np.concatenate([np.zeros(len(retract), "int32"), np.ones(len(seq), "int32")]),
            "color": np.concatenate([previous[retract], new]),
            "delta": np.concatenate([np.full(len(retract), -1, "int32"), np.ones(len(seq), "int32")]),
        }
    )


# Profiles: state of one user's profile versions and of the purchases that a late version may
# still change; rows (seq, side, key, value), side 0 for profile records and 1 for purchases.
PROFILE_STATE = (
    "version_seqs array<bigint>, versions array<string>, purchase_seqs array<bigint>, purchases array<string>, "
    "used array<bigint>"
)
POSITIONS_PER_MS = 1_000_000
LOOKED_UP = "seq long, key string, value string, found boolean, current string"


def _texts(values) -> np.ndarray:
    out = np.empty(len(values), dtype=object)
    out[:] = [None if pd.isna(v) else v for v in values]
    return out


def profile_lookups(key, chunks, state):
    """Each new purchase with the profile that was current, and earlier ones whose profile came late.

    Both logs have passed the positions up to the watermark. Of the versions there only the
    last can still be current, unless it is a delete; purchases there are settled.
    """
    rows = _collect(chunks)
    if rows.empty:
        return
    kept = state.get if state.exists else ([], [], [], [], [])
    profile = (rows["side"] == 0).to_numpy()
    seq, value = rows["seq"].to_numpy(dtype="int64"), _texts(rows["value"])

    version_seq = np.concatenate([np.array(kept[0], "int64"), seq[profile]])
    version = np.concatenate([_texts(kept[1]), value[profile]])
    version_seq, first = np.unique(version_seq, return_index=True)
    version = version[first]
    bought_seq = np.concatenate([np.array(kept[2], "int64"), seq[~profile]])
    bought = np.concatenate([_texts(kept[3]), value[~profile]])
    # -2: not looked up yet; -1: no version before the purchase.
    before = np.concatenate([np.array(kept[4], "int64"), np.full((~profile).sum(), -2)])

    at = np.searchsorted(version_seq, bought_seq, side="left")
    used = np.concatenate([[-1], version_seq])[at]
    text = np.concatenate([_texts([None]), version])[at]

    passed = state.getCurrentWatermarkMs() * POSITIONS_PER_MS
    last = np.searchsorted(version_seq, passed, side="right") - 1
    if last >= 0:
        last += version[last] is None
        version_seq, version = version_seq[last:], version[last:]
    open_ = bought_seq > passed
    if len(version_seq) or open_.any():
        columns = (version_seq, version, bought_seq[open_], bought[open_], used[open_])
        state.update(tuple(column.tolist() for column in columns))
    elif state.exists:
        state.remove()
    new = used != before
    if new.any():
        yield pd.DataFrame(
            {"seq": bought_seq[new], "key": key[0], "value": bought[new], "found": used[new] >= 0, "current": text[new]}
        )
