"""Fast, exact token ids: every distinct word is encoded once.

A tokenizer that splits text at white space before it merges gives a text the
ids of its words in order. ``WordEncoder`` uses this: it splits texts in front
of each space and around each line feed, looks each word of a group of texts up
once, and passes only new ones to the tokenizer. Where a cut could fall inside a run of white space,
the whole text goes to the tokenizer instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reportkit.llm.storage import slices

ROWS_AT_ONCE = 512
WORDS_KEPT = 1_000_000


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Texts to little-endian unsigned 32-bit ids, with a bounded memory of words."""

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._words_kept = words_kept

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _of_words(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word; none for one that its surroundings may change."""
        ids = list(map(self._known.get, words))
        # A word that begins or ends in white space, but for its own space, may belong to a longer run of it.
        # An empty one lies between two cuts, so white space may meet there too.
        new = [k for k, w in enumerate(words) if ids[k] is None and (
            w == "\n" or (w and not w[-1].isspace() and not w.removeprefix(" ")[0].isspace()))]
        if len(self._known) + len(new) > self._words_kept:
            # The words met first are the frequent ones.
            self._known = dict(islice(self._known.items(), self._words_kept // 2))
        for k, found in zip(new, self._ids([words[k] for k in new]), strict=True):
            ids[k] = self._known[words[k]] = found
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        marked = pa.array(["" if "\0" in t else t for t in texts], pa.large_string())
        for mark, cut in ((" ", "\0 "), ("\n", "\0\n\0")):
            marked = pc.replace_substring(marked, mark, cut)
        split = pc.split_pattern(marked, "\0")
        coded = split.flatten().dictionary_encode()
        ids = self._of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        held = np.frombuffer(b"".join(filter(None, ids)), dtype="<u4")
        sizes = np.array([len(i or b"") // 4 for i in ids], dtype=np.int64)
        at, word = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        # Where the ids of each word of the texts end, and how many words so far have none of their own.
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        unsure = np.concatenate([[0], np.cumsum(np.array([i is None for i in ids])[word])])
        stream = held[np.repeat(at[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        bounds = split.offsets.to_numpy()
        out = [stream[a:b].tobytes() for a, b in pairwise(ends[bounds].tolist())]
        for k in np.flatnonzero(np.diff(unsure[bounds]) + np.array(["\0" in t for t in texts])):
            out[k] = self._ids([texts[k]])[0]
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share."""
    return WordEncoder(path)


def encoded_rows(batches: Iterable[pa.RecordBatch], path: str,
                 end_id: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each row's document id and its token ids with ``end_id`` behind them."""
    encoder, end = word_encoder(path), np.array([end_id], dtype="<u4").tobytes()
    for rows in slices(batches, ROWS_AT_ONCE):
        texts = [t or "" for t in rows.column("text").to_pylist()]
        for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
            yield doc_id, np.frombuffer(ids + end, dtype="<u4")
