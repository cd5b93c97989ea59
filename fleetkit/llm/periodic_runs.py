"""Periodic runs: stretches of words that repeat with a fixed period, such as a phrase pasted over and over.

Periods are searched at dyadic scales. At scale ``b`` the words are cut into blocks of ``b``, and for every block one
convolution gives the sum of squared differences to the words at each distance from ``b`` to ``2b - 1`` behind it. The
sum is zero where the block occurs again. A run of four periods or more holds a whole block and its next occurrence, so
its period is among these distances. The convolution is a number-theoretic transform, which is exact modulo a prime;
what it finds is compared word by word while it is extended to the whole run.

Texts are handled whole, in slices of about a megabyte (a longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetkit.llm.words import byte_class, slices, span_hashes, split_words

LEAST_WORDS, LEAST_PERIODS = 6, 4
PRIME, ROOT = np.uint64(469762049), 3     # 7 * 2**26 + 1: transforms of up to 2**26 words
CELLS = 1 << 15                           # words transformed, or pairs compared, at once: few enough for the cache
#: All bytes but white space.
VISIBLE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The powers 0 to ``half - 1`` of a root of unity of order ``2 * half``, or of its inverse."""
    prime = int(PRIME)
    root = pow(ROOT, (prime - 1) // (2 * half), prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), prime)) % PRIME))
    return powers[:, None]


def _reduced(sums: np.ndarray) -> np.ndarray:
    return np.minimum(sums, sums - PRIME)      # below the prime, the unsigned difference wraps to a huge number


def _transformed(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column, in bit-reversed order."""
    half = len(columns) // 2
    while half:
        pair = columns.reshape(-1, 2, half, columns.shape[1])
        low, high = pair[:, 0], pair[:, 1]
        difference = (low + PRIME - high) * _roots(half, False) % PRIME
        low[...] = _reduced(low + high)
        high[...] = difference
        half //= 2
    return columns


def _restored(columns: np.ndarray) -> np.ndarray:
    """Inverse of :func:`_transformed`, times the number of rows."""
    half = 1
    while half < len(columns):
        pair = columns.reshape(-1, 2, half, columns.shape[1])
        low, high = pair[:, 0], pair[:, 1] * _roots(half, True) % PRIME
        pair[:, 1] = _reduced(low + PRIME - high)
        low[...] = _reduced(low + high)
        half *= 2
    return columns


def _occurrences(ids: np.ndarray, squares: np.ndarray, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) for each block of ``size`` ids that occurs again ``size`` to ``2 * size - 1`` ids later.

    ``wanted`` tells which blocks to look for; two more must follow the last. ``squares`` has the running sum of squared
    ids."""
    blocks = ids[: len(ids) // size * size].reshape(-1, size)
    # Half of 2 * size, which is a factor of the restored product, times the sum of squares from each place on.
    weight = (squares[size:] - squares[:-size]) % PRIME * np.uint64(size) % PRIME
    weight = weight[: len(weight) // size * size].reshape(-1, size)
    # Where the transform has the opposite frequency of each: turned round between powers of two.
    opposite = np.concatenate([[0], *(np.arange(2 * low - 1, low - 1, -1) for low in 1 << np.arange(size.bit_length()))])
    found_starts, found_distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    most = max(1, CELLS // (2 * size))
    for low in range(0, len(wanted), most):
        here = wanted[low: low + most]
        if not here.any():
            continue
        high = low + len(here)
        spectra = np.zeros((2 * size, len(here) + 2), np.uint64)
        spectra[:size] = blocks[low: high + 2].T
        _transformed(spectra)
        behind = spectra[:, 1:-1].copy()                     # the next two blocks in a row: even frequencies add up,
        behind[:size] += spectra[:size, 2:]                  # odd ones are subtracted
        behind[size:] += PRIME - spectra[size:, 2:]
        product = _restored(spectra[opposite, :-2] * behind % PRIME)[:size]
        distance, block = np.nonzero((product == _reduced(weight[low: high, 0] + weight[low + 1: high + 1].T)) & here)
        found_starts.append((low + block) * size)
        found_distances.append(distance + size)
    return np.concatenate(found_starts), np.concatenate(found_distances)


def _agreeing(ids: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many ids in a row, from ``at`` on in direction ``step``, equal the one ``distance`` behind them."""
    length, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
    width = 8
    while len(open_):
        rest = []
        for low in range(0, len(open_), max(1, CELLS // width)):
            some = open_[low: low + max(1, CELLS // width)]
            here = (at[some] + step * length[some])[:, None] + step * np.arange(width)
            there = here + distance[some][:, None]
            same = (here >= 0) & (there < len(ids))
            same &= ids[np.clip(here, 0, len(ids) - 1)] == ids[np.clip(there, 0, len(ids) - 1)]
            full = same.all(axis=1)
            length[some] += np.where(full, width, same.argmin(axis=1))
            rest.append(some[full])
        open_, width = np.concatenate(rest), min(2 * width, CELLS)
    return length


def find_runs(ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run of :data:`LEAST_PERIODS` periods and :data:`LEAST_WORDS` words or more.

    ``ids`` numbers the words of several texts from 0; those of text ``i`` are ``borders[i]:borders[i + 1]``. Runs are
    as long as they can be within their text, have their smallest period, and come by start, then period.
    """
    sizes = np.diff(borders)
    count, longest = len(ids), int(sizes.max(initial=0))
    # A word of its own behind each text ends every run there.
    shift = np.repeat(np.arange(len(sizes)), sizes)
    parted = count + np.arange(count + len(sizes), dtype=np.int64)
    parted[np.arange(count) + shift] = ids
    room = np.repeat(sizes, sizes + 1)                       # words of the text that a place belongs to
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    widest = 1 << max(0, (longest // LEAST_PERIODS).bit_length() - 1)
    padded = np.concatenate((parted, np.zeros(4 * widest, np.int64))).astype(np.uint64) % PRIME
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(padded * padded % PRIME, dtype=np.uint64)))
    runs = [np.zeros((3, 0), np.int64)]
    covered = np.zeros(len(parted), np.int64)                # where the farthest stretch found from here or before ends
    size = 1
    while LEAST_PERIODS * size <= longest:
        first = np.arange(0, len(parted) - size + 1, size)
        whole = (room[first] >= max(LEAST_WORDS, LEAST_PERIODS * size)) & (text[first] == text[first + size - 1])
        start, distance = _occurrences(padded, squares, whole, size)
        # A stretch within one of a smaller period repeats with that period too.
        new = covered[start] < start + size + distance
        start, distance = start[new], distance[new]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        follows = np.zeros(len(start), bool)                 # the block before it recurs at the same distance
        follows[1:] = (distance[1:] == distance[:-1]) & (start[1:] == start[:-1] + size)
        start, distance = start[~follows], distance[~follows]
        low = start - _agreeing(parted, start - 1, distance, -1)
        length = _agreeing(parted, start, distance, 1) + start - low + distance
        if len(low):
            found = np.unique(np.stack((low, length, distance)), axis=1)
            found = found[:, found[1] >= found[2] + size]
            np.maximum.at(covered, found[0], found[0] + found[1])
            covered = np.maximum.accumulate(covered)
            runs.append(found[:, found[1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * found[2])])
        size *= 2
    start, length, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, start))
    return start[order] - text[start[order]], length[order], period[order]


def _without_repeats(data: np.ndarray, borders: np.ndarray, words, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and borders of the texts' words that are not ``dropped``, joined by one space."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.first, kept, "right") - 1
    more = np.zeros(len(kept), np.int64)                     # a space follows unless it is the text's last word
    more[:-1] = text[1:] == text[:-1]
    change = np.zeros(len(data) + 2, np.int64)
    change[words.starts[kept]] += 1
    np.subtract.at(change, words.ends[kept] + more, 1)
    stay = np.cumsum(change[: len(data)]) > 0
    total = np.concatenate(([0], np.cumsum(stay)))
    return np.where(VISIBLE[data], data, ord(" ")).astype(np.uint8)[stay], total[borders]


def _described(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(runs, collapsed text) of the texts, slice by slice."""
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for _, _, data, borders in slices(texts):
        words = split_words(data, borders, VISIBLE, fold=False)
        _, ids = np.unique(span_hashes(words.data, words.starts, words.ends), return_inverse=True)
        start, length, period = find_runs(ids, words.first)
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.subtract.at(change, start + length, 1)
        body, ends = _without_repeats(data, borders, words, np.cumsum(change[:-1]) > 0)
        text = np.searchsorted(words.first, start, "right") - 1
        rows = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)],
                                          fields=list(kind))
        yield (pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(borders))), pa.int32()), rows),
               pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(body)))


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed), one row for every row of ``docs``, repeated or not.

    Words are what white space parts, and are compared as they are. ``runs`` lists the runs by start, then period, with
    their first word's number from 0, their length and their period in words. ``collapsed`` has the words but the
    repeats (all of a run behind its first period), joined by one space. A null or empty text has no runs and an empty
    ``collapsed``.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for runs, collapsed in _described(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(runs)), runs, collapsed.cast(pa.string())],
                    names=[key, "runs", "collapsed"])
                done += len(runs)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        describe, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
