"""Byte-level BPE encoding and decoding that matches the output of ``tiktoken``.

Texts are split into pre-tokens by a regex. Pre-tokens already in the vocabulary are resolved by a
minimal perfect hash lookup, vectorized over a slice of texts. The rest start as a linked list of
bytes, and a min-heap merges adjacent pairs in rank order, so even a huge pre-token is O(n log n).
"""

import base64
import os
import struct
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from chartspark.llm.batches import prepare_workers, text_function
from chartspark.llm.perfect_hash import PerfectHash
from chartspark.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from chartspark.llm.ragged import concat_by_bounds, flatten_bytes
from chartspark.llm.tokens import ID_TYPE

_DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
_REMEMBERED_MERGES = 1 << 19
_MAX_CACHED_TOKEN_BYTES = 48


class _MergeCache(dict):
    """Bounded cache of token ids by pre-token; merges on a miss and stores only short keys."""

    def __init__(self, merge: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._merge = merge

    def __missing__(self, pre_token: bytes) -> bytes:
        if len(self) >= _REMEMBERED_MERGES:
            # Evict the newest entries, since pre-tokens first seen late tend to be the rarest.
            for _ in range(len(self) // 4):
                self.popitem()
        ids = self._merge(pre_token)
        if len(pre_token) <= _MAX_CACHED_TOKEN_BYTES:
            self[pre_token] = ids
        return ids


class BytePairEncoding:
    """A BPE vocabulary, where each token's rank is its id, and its pre-tokenization pattern."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if None in self._byte_ids or len(tokens_by_id) < len(ranks):
            raise ValueError(
                "every byte needs a rank, and no two entries may share one"
            )
        self._entries = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._whole = PerfectHash.of(self._entries.drop_null())
        self._slot_ids = np.array(
            [ranks[key] for key in self._whole.keys.to_pylist()], ID_TYPE
        )
        self._splitter = PreTokenizer(pattern)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairEncoding":
        """Read a ``.tiktoken`` file, by default the multilingual one in ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        lines = filter(None, map(bytes.split, file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text to token ids, packed as the bytes of an ``ID_TYPE`` array."""
        pre_tokens = self._splitter.split(texts)
        dict_array = pre_tokens.values.dictionary_encode()
        slots = self._whole.find(dict_array.dictionary)
        out_of_vocab = dict_array.dictionary.filter(slots < 0).to_numpy(
            zero_copy_only=False
        )
        merged_ids = list(map(self._memory.__getitem__, out_of_vocab))
        vocab_ids = (
            pa.array(self._slot_ids[slots])
            .view(pa.binary(ID_TYPE.itemsize))
            .cast(pa.binary())
        )
        ids = pc.replace_with_mask(
            vocab_ids, slots < 0, pa.array(merged_ids, pa.binary())
        )
        return concat_by_bounds(
            ids.take(dict_array.indices), pre_tokens.offsets.to_numpy()
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each packed id sequence to bytes, treating null as an empty sequence."""
        values, offsets = flatten_bytes(encoded.fill_null(b""))
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"ids must be {ID_TYPE.itemsize} bytes each")
        ids = values.view(ID_TYPE)
        tokens = self._entries.take(pa.array(ids, mask=ids >= len(self._entries)))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return concat_by_bounds(tokens, offsets // ID_TYPE.itemsize)

    def _merge(self, pre_token: bytes) -> bytes:
        """Apply BPE merges to an out-of-vocabulary pre-token, breaking rank ties leftmost first.

        ``ranks`` holds the rank of merging each token with the next. Each heap item packs a rank
        and a position into one integer, and is stale if that position's rank has since changed.
        """
        merge_ranks, size = self._partners, len(pre_token)
        # The trailing -1 is a sentinel that both follows the last token and precedes the first.
        ids = [*map(self._byte_ids.__getitem__, pre_token), -1]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        ranks = list(map(dict.get, map(merge_ranks.__getitem__, ids), ids[1:]))
        heap = [
            rank * size + left for left, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            merged_id, left = divmod(heappop(heap), size)
            if ranks[left] != merged_id:
                continue
            previous, right = prev_pos[left], next_pos[left]
            next_pos[left] = following = next_pos[right]
            prev_pos[following] = left
            ids[left], ids[right], ranks[right] = merged_id, -1, None
            ranks[left] = rank = merge_ranks[merged_id].get(ids[following])
            if rank is not None:
                heappush(heap, rank * size + left)
            ranks[previous] = rank = merge_ranks[ids[previous]].get(merged_id)
            if rank is not None:
                heappush(heap, rank * size + previous)
        token_ids = [token_id for token_id in ids if token_id >= 0]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    @cached_property
    def _memory(self) -> _MergeCache:
        return _MergeCache(self._merge)

    @cached_property
    def _partners(self) -> list[dict[int, int]]:
        """Merge table where ``[left_id][right_id]`` is the rank of the concatenated token."""
        tokens = enumerate(self._whole.keys.to_pylist())
        splits = [
            (token[:i], token[i:], slot)
            for slot, token in tokens
            for i in range(len(token))
        ]
        *halves, merged_slots = zip(*splits)
        slots = np.stack(
            [*(self._whole.find(pa.array(half)) for half in halves), merged_slots]
        )
        merge_ranks: list[dict[int, int]] = [{} for _ in range(len(self._entries) + 1)]
        for left, right, merged_id in self._slot_ids[
            slots.T[(slots >= 0).all(axis=0)]
        ].tolist():
            merge_ranks[left][right] = merged_id
        return merge_ranks


def encode_texts(documents: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (four little-endian bytes per token) and ``n_tokens``.

    Texts are never truncated. There are no special tokens, so their strings are encoded as plain
    text. Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD. Duplicate rows
    and rows without a doc_id are preserved, and empty input gives empty output. Existing ``ids``
    and ``n_tokens`` columns are overwritten, and all others are kept. There is no shuffle, and
    only the vocabulary is broadcast.
    """
    spark = documents.sparkSession
    encoding_bc = spark.sparkContext.broadcast(encoding)
    encode = text_function(
        spark, lambda texts: encoding_bc.value.encode(texts), "binary"
    )
    n_tokens = expr(f"octet_length(ids) div {ID_TYPE.itemsize}")
    return documents.withColumn("ids", encode("text")).withColumn("n_tokens", n_tokens)


def decode_ids(encoded_df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, overwriting any column of that name.

    The result is binary because a truncated sequence may end mid-character. Null decodes to empty
    bytes, and an out-of-vocabulary id fails the job.
    """
    spark = encoded_df.sparkSession
    prepare_workers(spark)
    encoding_bc = spark.sparkContext.broadcast(encoding)

    def decode(ids: pa.Array) -> pa.Array:
        return encoding_bc.value.decode(ids)

    return encoded_df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))
