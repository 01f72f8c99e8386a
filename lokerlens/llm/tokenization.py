"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. A byte-level BPE tokenizer never merges across word boundaries,
so texts are split into words and each worker caches the encoding of each distinct word. The ids
match those from encoding the whole text. Other tokenizer types receive unsplit texts.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lokerlens.errors import JobError
from lokerlens.llm.batches import to_binary_array, flatten_bytes, slice_batches
from lokerlens.llm.memory import limit_batch_bytes, release_freed_memory
from lokerlens.llm.words import byte_mask

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 4096

# Leading UTF-8 bytes of every character that any regex dialect treats as whitespace.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3\xef"
_MAY_START_WHITESPACE = bytes(byte in _WHITESPACE_LEAD_BYTES for byte in range(256))
_LETTER_OR_DIGIT = bytes(bytes([byte]).isalnum() for byte in range(256))
_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the vocabulary file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        limit_batch_bytes(spark)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._may_cut = _uses_byte_level_pretokenizer(config)
        self._end = pa.scalar(array("I", [end_id]).tobytes(), pa.binary())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the end id, packed as little-endian uint32."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        words = (
            to_binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
        )
        ids_by_word = self._word_encoder().ids_of(words.dictionary)
        ids, word_offsets = flatten_bytes(ids_by_word.take(words.indices))
        encoded = to_binary_array(
            ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]
        )
        return pc.binary_join_element_wise(
            encoded, self._end, pa.scalar(b"", pa.binary())
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode (doc_id, text) batches into small (doc_id, ids) batches, preserving row order."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": self.encode(batch["text"])}
            )
        self._word_encoder().unload()

    def _word_encoder(self) -> "_WordEncoder":
        # Workers reuse broadcast values across tasks, so a cache stored there is reused too.
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = _WordEncoder(worker_state["definition"])
        return worker_state["words"]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets, keeping added tokens attached to their adjacent bytes."""
        is_split = _word_starts(data, text_offsets) & self._may_cut
        for token in self._added_tokens:
            for start in _find_occurrences(token, data):
                is_split[max(start - 1, 0) : start + len(token) + 1] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


class _WordEncoder:
    """A tokenizer that caches words and their token ids in two flat arrays of bounded size."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. ``words`` must not contain duplicates."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        # Arrow's default allocator would retain the memory of the replaced arrays.
        pool = pa.system_memory_pool()
        self._ids = pa.concat_arrays([self._ids, *self._encoded(new_words)], pool)
        self._words = pa.concat_arrays([self._words, new_words], pool)
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        return token_ids

    def unload(self) -> None:
        """Free the tokenizer until it is needed again, keeping the word cache."""
        self._tokenizer = None
        release_freed_memory()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encoded(self, words: pa.Array) -> Iterator[pa.Array]:
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            yield pa.array(
                [array("I", enc.ids).tobytes() for enc in encodings], pa.binary()
            )


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(token["rstrip"] for token in config["added_tokens"])
    )


def _find_occurrences(token: bytes, data: np.ndarray) -> Iterator[int]:
    """Yield the start offset of every match of ``token`` in ``data``, including overlaps."""
    pattern, start = re.compile(re.escape(token)), 0
    while match := pattern.search(data, start):
        yield match.start()
        start = match.start() + 1


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where splitting leaves the byte-level BPE tokens unchanged.

    A space directly before a word belongs to that word, a line feed directly before a word is its
    own segment, and ASCII punctuation never merges with a preceding letter or digit.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    word_follows = ~byte_mask(data[1:], _MAY_START_WHITESPACE) & ~is_split[1:-1]
    last_line_feed = (data[:-1] == ord("\n")) & word_follows
    is_split[:-2] |= (data[:-1] == ord(" ")) & word_follows | last_line_feed
    is_split[1:-1] |= last_line_feed
    is_split[1:-1] |= byte_mask(data[:-1], _LETTER_OR_DIGIT) & byte_mask(
        data[1:], _PUNCTUATION
    )
    return is_split
