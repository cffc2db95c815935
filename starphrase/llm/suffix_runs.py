"""Sorted runs of suffixes: front coding for the shuffle, and a k-way merge using a loser tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (truncated suffix, left context, partition hash, document id, offset in the document)
Suffix = tuple[bytes, bytes, int, int, int]
# (lcp, suffix) pairs in suffix order, where lcp is the length of the longest common prefix with the previous suffix.
Run = Iterator[tuple[int, Suffix]]

# LCP length, tail length, left context length, partition hash, document id and offset.
COLUMN_TYPES = tuple(map(np.dtype, ["<u4", "<u4", "<u4", "<u4", "<i8", "<u4"]))
COUNT_BYTES = 4
EXHAUSTED = (-1, None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the longest common prefix length, skipping the first ``known`` bytes, which are assumed equal."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known:end], "big") ^ int.from_bytes(
        second[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each shares with the previous one."""
    texts, left_contexts, *numeric_columns = zip(*suffixes)
    lcps = [0, *map(common_prefix, texts, texts[1:])]
    tails = [text[lcp:] for text, lcp in zip(texts, lcps)]
    columns = [
        lcps,
        list(map(len, tails)),
        list(map(len, left_contexts)),
        *numeric_columns,
    ]
    buffers = [
        np.array(column, dtype).tobytes()
        for column, dtype in zip(columns, COLUMN_TYPES)
    ]
    count = len(texts).to_bytes(COUNT_BYTES, "little")
    return zstandard.compress(
        b"".join([count, *buffers, *map(bytes.__add__, left_contexts, tails)]), 1
    )


def decode_run(encoded: bytes) -> Run:
    """Decode a run, yielding its ``(lcp, suffix)`` pairs in order."""
    data = zstandard.decompress(encoded)
    count = int.from_bytes(data[:COUNT_BYTES], "little")
    pos = COUNT_BYTES
    columns = []
    for dtype in COLUMN_TYPES:
        columns.append(map(int, np.frombuffer(data, dtype, count, pos)))
        pos += count * dtype.itemsize
    text = b""
    for lcp, tail_len, context_len, partition_hash, doc_id, offset in zip(*columns):
        tail_start = pos + context_len
        left_context = data[pos:tail_start]
        pos = tail_start + tail_len
        text = text[:lcp] + data[tail_start:pos]
        yield lcp, (text, left_context, partition_hash, doc_id, offset)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP-aware loser tree (Bingmann, Eberle and Sanders, 2017).

    Each node stores the loser of its comparison and that loser's LCP with the winner. A run's next suffix is compared
    only with those that lost to the suffix just emitted, so all their LCPs are relative to that suffix. The one with
    the longer LCP sorts first. Bytes are compared only when the LCPs are equal, starting from that offset.
    """
    n_runs = len(runs)
    heads = [next(run, EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]
    suffixes = [head[1] for head in heads]
    losers: list[int | None] = [None] * n_runs

    def sift_up(winner: int) -> int | None:
        """Replay comparisons from a run's leaf to the root. During initialization, stop at the first empty node."""
        node = (n_runs + winner) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                return None
            winner_lcp = lcps[winner]
            if lcps[opponent] > winner_lcp:
                losers[node], winner = winner, opponent
            elif lcps[opponent] == winner_lcp >= 0:
                winner_text = suffixes[winner][0]
                opponent_text = suffixes[opponent][0]
                lcp = common_prefix(winner_text, opponent_text, winner_lcp)
                if opponent_text[lcp : lcp + 1] < winner_text[lcp : lcp + 1]:
                    losers[node], winner = winner, opponent
                lcps[losers[node]] = lcp
            node >>= 1
        return winner

    winner = None
    for run_index in range(n_runs):
        winner = sift_up(run_index)
    while n_runs and suffixes[winner] is not None:
        yield lcps[winner], suffixes[winner]
        lcps[winner], suffixes[winner] = next(runs[winner], EXHAUSTED)
        winner = sift_up(winner)
