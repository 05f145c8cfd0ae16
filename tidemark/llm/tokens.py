"""Token ids of whole texts, with each distinct word encoded once per task.

The vocabulary drops white space and never merges across it, so a text's ids
are its words' ids in order. Texts that may hold a special token are encoded
as a whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

VOCABULARY = "word_bpe_49k.json"
ENDINGS = b".,!?;:*$%&#|"
#: The vocabulary spells a word by its bytes, with these letters for bytes that don't print.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
CACHED_WORDS = 500_000  # a task's word table starts anew beyond this size
BATCH_BYTES = 8 << 20


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content; the default folder is the one that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Ids of many texts as one array, each text followed by the end id."""

    def __init__(self, vocabulary: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self.known: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: bytes) -> bytes:
        core = word.rstrip(ENDINGS)
        text = core.decode()
        # Normalising leaves such a word as it is, so it can go straight to the model.
        if text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
            ids = self.known.get(core)
            if ids is None:
                letters = text if text.isascii() else core.decode("latin-1").translate(BYTE_LETTERS)
                ids = self.known[core] = array("H", [t.id for t in self.model.tokenize(letters)]).tobytes()
            if len(core) < len(word):
                ending = word[len(core):]
                if ending not in self.known:
                    self.known[ending] = self._whole(ending.decode())
                ids += self.known[ending]
        else:
            ids = self._whole(word.decode())
        self.known[word] = ids
        return ids

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one more entry than texts)."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known[b""] = b""
        texts = texts.fill_null("")
        lowered = pc.ascii_lower(texts)
        special = np.zeros(len(texts), dtype=bool)
        for content in self.specials:
            special |= pc.match_substring(lowered, content.lower()).to_numpy(zero_copy_only=False)
        if special.any():
            # Such a text becomes one word that no other text can hold, since it has a capital letter.
            marks = [f"T{i}" if whole else None for i, whole in enumerate(special.tolist())]
            for i in np.flatnonzero(special).tolist():
                self.known[marks[i].encode()] = self._whole(texts[i].as_py())
            lowered = pc.coalesce(pa.array(marks, pa.string()), lowered)
        split = pc.ascii_split_whitespace(lowered)
        coded = split.flatten().dictionary_encode()
        at = coded.indices.to_numpy()
        known, encode = self.known.get, self._word
        ids = [i if (i := known(w)) is not None else encode(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 2
        flat = np.frombuffer(b"".join(ids), dtype=np.uint16)
        begin = np.cumsum(sizes) - sizes
        lengths = sizes[at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        out = flat[np.repeat(begin[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(out, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(doc_id column, ids, bounds)`` for runs of rows of ``(doc_id, text)`` batches, a few megabytes at a time."""
    encoder = WordEncoder(vocabulary, end_id)
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).fill_null(0).to_pylist()
        first, size = 0, 0
        for i, own in enumerate(sizes):
            size += own
            if size > BATCH_BYTES or i == len(sizes) - 1:
                run = batch.slice(first, i + 1 - first)
                yield run.column(0), *encoder.encode(run.column(1))
                first, size = i + 1, 0


def shared_vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary (under two megabytes, whatever the corpus) as a broadcast value."""
    return spark.sparkContext.broadcast(vocabulary_text(path))
