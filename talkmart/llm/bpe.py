"""Byte-level BPE encoding and decoding using a published rank table.

The table is a ``.tiktoken`` file; each line holds a base64 token and its rank, which is its id.
There are no special tokens. Null or empty text has no tokens, and invalid UTF-8 is replaced with
U+FFFD. Rank ties are broken by merging the leftmost pair first. Rows are encoded independently and
without truncation, so there is no shuffle. Duplicate rows are kept and extra columns are dropped.
"""

import base64
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.llm.arrays import to_list_array, to_struct_array, sizes_to_offsets, ranges
from talkmart.llm.pretokenizer import find_piece_offsets
from talkmart.llm.text_blocks import byte_slices, map_blocks, utf8_bytes
from talkmart.llm.workers import ship_package

# Size limit for broadcasting the rank table. Published tables are up to 4 MB.
MAX_RANKS_BYTES = 32 << 20

# Per-task token cache limits (number of pieces and bytes per piece): about 40 MB in total.
_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_BYTES = 64

_TOKEN_ID_DTYPE = np.dtype(np.int32)
_ENCODING_SCHEMA = "token_ids:array<int>, token_offsets:array<int>"


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each document into ``token_ids`` and their starting byte offsets, ``token_offsets``."""
    ranks = _BroadcastRanks(docs.sparkSession, ranks_path)
    encoding = map_blocks(
        F.make_valid_utf8("text"),
        lambda texts: ranks.tokenizer.encode(texts),
        f"struct<{_ENCODING_SCHEMA}>",
    )
    return docs.select("doc_id", encoding.alias("encoding")).select(
        "doc_id", "encoding.*"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each document's ``token_ids`` into the binary column ``decoded``.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    ship_package(encoded.sparkSession)
    ranks = _BroadcastRanks(encoded.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        return ranks.tokenizer.decode(token_ids)

    return encoded.select("doc_id", decode_tokens("token_ids").alias("decoded"))


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Compute the :func:`encode` and :func:`decode` columns in one pass to audit tokenization."""
    ranks = _BroadcastRanks(docs.sparkSession, ranks_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        tokenizer = ranks.tokenizer
        ids, offsets = tokenizer.encode(texts).flatten()
        return to_struct_array(
            token_ids=ids, token_offsets=offsets, decoded=tokenizer.decode(ids)
        )

    encoding = map_blocks(
        F.make_valid_utf8("text"),
        round_trip,
        f"struct<{_ENCODING_SCHEMA}, decoded:binary>",
    )
    return docs.select("doc_id", encoding.alias("encoding")).select(
        "doc_id", "encoding.*"
    )


class Tokenizer:
    """Encodes and decodes blocks of rows within a task."""

    def __init__(self, ranks_file: bytes) -> None:
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._token_sizes = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        # Ids are packed as bytes, which use far less memory than tuples in an LRU cache.
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Return each text's token ids and byte offsets, encoding each distinct piece only once."""
        data, text_offsets = utf8_bytes(texts)
        pieces = byte_slices(
            data, find_piece_offsets(data, text_offsets)
        ).dictionary_encode()
        packed_ids = [
            self._cache.get(piece) or self._merge_and_cache(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // _TOKEN_ID_DTYPE.itemsize
        )
        codes = pieces.indices.to_numpy()
        token_indices = ranges(sizes_to_offsets(counts).take(codes), counts.take(codes))
        ids = np.frombuffer(b"".join(packed_ids), _TOKEN_ID_DTYPE).take(token_indices)

        starts = sizes_to_offsets(self._token_sizes.take(ids))
        list_offsets = np.searchsorted(starts, text_offsets)
        starts = starts[:-1] - np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return to_struct_array(
            token_ids=to_list_array(list_offsets, ids),
            token_offsets=to_list_array(list_offsets, starts.astype(np.int32)),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each array of token ids to bytes."""
        ids = token_ids.values.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(token_ids.offsets.to_numpy(), tokens), b""
        )
        return pc.if_else(token_ids.is_valid(), joined, None)

    def _merge_and_cache(self, piece: bytes) -> bytes:
        ids = array(_TOKEN_ID_DTYPE.char, self._merge(piece)).tobytes()
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._cache[piece] = ids
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

        Candidate pairs are kept in a heap, so the running time is near-linear in the piece length.
        """
        ranks = self._ranks
        get_rank = self._ranks.get
        size = len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # Parts are indexed by start offset. An end of 0 marks a part merged into its predecessor.
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        pairs = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(piece[left : left + 2])) is not None
        ]
        heapify(pairs)
        while pairs:
            _, left, right, end = heappop(pairs)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right], previous[end] = end, 0, left
            if left > 0 and (rank := get_rank(piece[previous[left] : end])) is not None:
                heappush(pairs, (rank, previous[left], left, end))
            if end < size and (rank := get_rank(piece[left : ends[end]])) is not None:
                heappush(pairs, (rank, left, end, ends[end]))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _BroadcastRanks:
    """A broadcast rank table from which each task lazily builds one task-scoped tokenizer."""

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        path = Path(ranks_path)
        if path.stat().st_size > MAX_RANKS_BYTES:
            raise ValueError(
                f"{path} has over {MAX_RANKS_BYTES} bytes, too many to broadcast."
            )
        self._file = spark.sparkContext.broadcast(path.read_bytes())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(self._file.value)
