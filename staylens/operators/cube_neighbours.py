"""The listings nearest each asked place, for the places and listings of one cube of space."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS = 50_000  # distances held at a time, few enough for a processor's cache


def on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> list[np.ndarray]:
    phi, lmb = np.radians(latitude), np.radians(longitude)
    return [np.cos(phi) * np.cos(lmb), np.cos(phi) * np.sin(lmb), np.sin(phi)]


def nearest_in_cube(k: int):
    """The task function that finds, for each place (first table), its ``k`` nearest listings (second table).

    Listings that lie as far as the last one, within rounding, are returned too. ``chord`` is
    the straight distance on a sphere of radius 1.
    """

    def search(places: pa.Table, listings: pa.Table) -> pa.Table:
        q = on_sphere(places["qlat"].to_numpy(), places["qlon"].to_numpy())
        p = on_sphere(listings["llat"].to_numpy(), listings["llon"].to_numpy())
        rows, step = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], max(1, PAIRS // max(1, len(p[0])))
        for start in range(0, len(q[0]) if len(p[0]) else 0, step):
            square = sum((a[start : start + step, None] - b) ** 2 for a, b in zip(q, p))
            last = np.partition(square, k - 1, axis=1)[:, k - 1] if square.shape[1] > k else np.full(len(square), np.inf)
            place, listing = np.nonzero(square <= (np.sqrt(last) + 1e-12)[:, None] ** 2)
            rows.append((place + start, listing, np.sqrt(square[place, listing])))
        place, listing, chord = map(np.concatenate, zip(*rows))
        found = places.select(["request_id", "qlat", "qlon"]).take(pa.array(place))
        for name in ("id", "llat", "llon"):
            found = found.append_column(name, listings[name].take(pa.array(listing)))
        return found.append_column("chord", pa.array(chord))

    return search
