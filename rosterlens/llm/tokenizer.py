"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
import zlib
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from rosterlens.llm.batches import buffers, from_buffers, apply_text_udf
from rosterlens.llm.documents import repartition_corpus
from rosterlens.llm.words import character_mask, map_words_cached

_CHUNKS_PER_CALL = 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian uint32, regardless of their stored dtype."""
    return zlib.crc32(ids.astype("<u4"))


class TextEncoder:
    """Tokenizer wrapper that encodes texts without special tokens and appends ``end_id`` to each.

    Ids are packed into a binary column as ``id_type``, using two bytes each if the vocabulary
    fits. Special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary_size = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, ids)`` for each row. Null or empty text encodes to just ``end_id``."""
        # Each Python worker loads a broadcast once, so the word cache is reused across tasks.
        shared = docs.sparkSession.sparkContext.broadcast((self._tokenizer, {}))
        encode = partial(_encode, shared, np.array([self.end_id], self.id_type))
        return repartition_corpus(docs).select(
            "doc_id", apply_text_udf(encode, "binary", "text").alias("ids")
        )


def _encode(shared: Broadcast, ending: np.ndarray, texts: pa.Array) -> pa.BinaryArray:
    tokenizer, cache = shared.value
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True

    def encode_chunks(chunks: list[str]):
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array(ending.dtype.char, encoding.ids).tobytes()

    data, offsets = buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if _splits_at_words(tokenizer):
        is_boundary[1:-1] = _find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    encoded = map_words_cached(
        from_buffers(data, boundaries), encode_chunks, cache, pa.binary()
    )
    packed_ids, chunk_offsets = buffers(encoded)
    token_offsets = (
        chunk_offsets[np.searchsorted(boundaries, offsets)] // ending.itemsize
    )
    ids = np.insert(packed_ids.view(ending.dtype), token_offsets[1:], ending[0])
    return from_buffers(
        ids, (token_offsets + np.arange(len(token_offsets))) * ending.itemsize
    )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the byte-level regex splits in any context.

    No token spans these boundaries, so each distinct chunk only needs to be encoded once.
    """
    is_letter = character_mask(data, string.ascii_letters)
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_word_end | (is_visible[:-1] & character_mask(data, " \n")[1:])
