"""Per-block n-gram counting, with a request/reply exchange to look up corpus-wide counts.

Counts for a large corpus do not fit on one machine, so they are sharded by n-gram hash. Each block
of texts sends each shard one request with its distinct n-grams and local counts, and the shard
replies with the totals across all blocks. This pre-aggregation avoids hot keys: a shard receives
an n-gram once per block regardless of its frequency. With very many shards, a message shrinks to a
single n-gram and the exchange becomes an ordinary row shuffle; no Python runs per short message.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.llm.batches import binary_array, flatten_bytes
from tidegauge.llm.messages import PACKED_SCHEMA, pack_runs, unpack_runs
from tidegauge.llm.words import extend_hashes, hash_words, dictionary_encode_words

_ROUTING_SCHEMA = "block BIGINT, length BIGINT, shard BIGINT"
REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, lower_halves BINARY, steps {PACKED_SCHEMA}, counts {PACKED_SCHEMA}"
REPLY_SCHEMA = f"{_ROUTING_SCHEMA}, counts {PACKED_SCHEMA}"

# Higher-order n-grams dominate shuffle size, so their 64-bit hashes are truncated by one byte.
KEY_BITS = 56


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one length in a block, sorted by their hashes, ``keys``.

    ``counts`` covers only the block's training texts. ``context`` and ``suffix`` index the previous
    level for the n-gram without its last and first token respectively. Both are None for unigrams.
    """

    keys: np.ndarray
    counts: np.ndarray
    context: np.ndarray | None = None
    suffix: np.ndarray | None = None


class TokenBlock:
    """A block of texts flattened into one ``tokens`` array, with its n-gram ``levels``.

    Each token is an index into the unigram level. Every text is terminated by ``end``, which also
    marks the start of the next text. Spans that cross this boundary are not valid n-grams and are
    mapped to the sentinel key 0, which is never read.
    """

    def __init__(self, texts: pa.Array, training: np.ndarray, order: int) -> None:
        words = dictionary_encode_words(texts)
        hashes = np.append(hash_words(words.vocabulary), hash_words(pa.array([""])))
        hashes, _, token_ids = _factorise_keys(hashes)
        self.end = token_ids[-1]
        self.tokens = np.insert(token_ids[words.codes], words.bounds[1:], self.end)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        training_mask = np.repeat(training, np.diff(self.bounds))

        def count_training_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
            return np.bincount(codes[training_mask], minlength=size).astype(np.uint32)

        self.levels = [
            NgramLevel(hashes, count_training_ngrams(self.tokens, len(hashes)))
        ]
        prev_codes = self.tokens
        crosses_boundary = np.zeros(len(self.tokens), np.bool_)
        for _ in range(1, order):
            keys = extend_ngram_keys(
                self.levels[-1].keys[np.roll(prev_codes, 1)], hashes[self.tokens]
            )
            keys[crosses_boundary] = 0
            keys, positions, codes = _factorise_keys(keys)
            self.levels.append(
                NgramLevel(
                    keys,
                    count_training_ngrams(codes, len(keys)),
                    prev_codes[positions - 1],
                    prev_codes[positions],
                )
            )
            prev_codes = codes
            crosses_boundary = np.roll(crosses_boundary | (self.tokens == self.end), 1)

    def requests(self, block_id: int, num_shards: int) -> pa.Table:
        """Build one ``REQUEST_SCHEMA`` row per n-gram length and hash range used by the block.

        Keys are sorted, so their upper 32 bits are delta-encoded as ``steps`` to keep them small.
        """
        tables = []
        for length, level in enumerate(self.levels, 1):
            max_key = (1 << (64 if length == 1 else KEY_BITS)) - 1
            shard_ids = level.keys // np.uint64(max_key // num_shards)
            starts = np.append(0, np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1)
            offsets = np.append(starts, len(shard_ids))
            deltas = np.diff(level.keys >> 32, prepend=np.uint64(0))
            deltas[starts] = level.keys[starts] >> 32
            columns = {
                "block": np.full(len(starts), block_id),
                "length": np.full(len(starts), length),
                "shard": shard_ids[starts].astype(np.int64),
                "lower_halves": binary_array(
                    level.keys.astype("<u4"), 4 * offsets
                ).cast("binary"),
                "steps": pack_runs(deltas, offsets),
                "counts": pack_runs(level.counts, offsets),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)


def extend_ngram_keys(keys: np.ndarray, token_keys: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram after appending one token."""
    extended = extend_hashes(keys, token_keys)
    extended >>= np.uint64(64 - KEY_BITS)
    return extended


def answer_requests(requests: pa.Table) -> pa.Table:
    """Build the ``REPLY_SCHEMA`` rows for all of one shard's requests for one n-gram length."""
    totals, codes, offsets = _sum_counts_by_key(requests)
    counts = pack_runs(totals[codes], offsets)
    return requests.select(["block", "length", "shard"]).append_column("counts", counts)


def tally_requests(requests: pa.Table) -> pa.Table:
    """Count one shard's total (``tokens``) and distinct (``types``) training n-grams."""
    totals = _sum_counts_by_key(requests)[0]
    return pa.table(
        {"tokens": [int(totals.sum())], "types": [int(np.count_nonzero(totals))]}
    )


def read_replies(replies: pa.Table, order: int) -> list[np.ndarray]:
    """Return the corpus-wide counts of a block's n-grams, one array per level."""
    levels = (
        replies.filter(pc.equal(replies["length"], n)) for n in range(1, order + 1)
    )
    return [unpack_runs(level.sort_by("shard")["counts"]) for level in levels]


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the totals per distinct key, each entry's index into them, and the request offsets."""
    low_bits, offsets = flatten_bytes(requests["lower_halves"].combine_chunks())
    offsets = offsets // 4
    high_bits = unpack_runs(requests["steps"]).cumsum()
    high_bits[offsets[1] :] -= np.repeat(
        high_bits[offsets[1:-1] - 1], np.diff(offsets[1:])
    )
    distinct_keys, _, codes = _factorise_keys(high_bits << 32 | low_bits.view("<u4"))
    totals = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(totals, codes, unpack_runs(requests["counts"]))
    return totals, codes, offsets


def _factorise_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one input position for each, and the inverse indices."""
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    is_new = np.ones(len(keys), np.bool_)
    is_new[1:] = keys[1:] != keys[:-1]
    codes = np.empty(len(keys), np.int32)
    codes[order] = is_new.cumsum(dtype=np.int32) - 1
    return keys[is_new], order[is_new], codes
