"""Tokenise long texts word by word, each distinct word once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.arrow_text import flat_text, steps

#: Words after which a task begins a new cache. It keeps the one before too, so only words unused for that long are encoded again.
CACHED_WORDS = 200_000
#: Words that are encoded at once; the library's result for a word takes about a thousand times its ids.
ENCODED_AT_ONCE = 10_000
#: Text that is split at once.
SPLIT_BYTES = 2 << 20


class WordEncoder:
    """Ids of texts whose words are encoded independently of each other.

    ``split`` turns a string column into lists of words; ``encode`` gives a list
    of ids for each of the words it is given. With ``flags``, the last number of each
    list isn't an id but holds flags of the word.
    """

    def __init__(self, split: Callable[[pa.Array], pa.Array], encode: Callable[[list[str]], list[list[int]]], flags: bool = False):
        self.split, self.encode, self.flags, self.known, self.older = split, encode, flags, {}, {}

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, offsets and flags (those that all words have) of a few texts at a time, in order; null counts as empty."""
        column = column.fill_null("")
        for first, end in steps(flat_text(column)[1], SPLIT_BYTES):
            lists = self.split(column.slice(first, end - first))
            words = lists.flatten().dictionary_encode()
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.known) > CACHED_WORDS:
                self.known, self.older = {}, self.known
            new = [w for w in distinct if w not in self.known]
            if self.older:
                self.known.update((w, self.older[w]) for w in new if w in self.older)
                new = [w for w in new if w not in self.known]
            for at in range(0, len(new), ENCODED_AT_ONCE):
                part = new[at:at + ENCODED_AT_ONCE]
                # As bytes, the ids of a word take a quarter of the memory of a list of numbers.
                self.known.update((w, array("I", ids).tobytes()) for w, ids in zip(part, self.encode(part)))
            found = [self.known[w] for w in distinct]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids = np.frombuffer(b"".join(found), np.uint32)
            begin = np.cumsum(sizes) - sizes
            marks = ids[begin + sizes - 1] if self.flags else np.zeros(len(found), np.uint32)
            sizes = sizes - self.flags
            index = words.indices.to_numpy()
            length = sizes[index]
            ends = np.cumsum(length)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[index] - (ends - length), length)
            bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
            missing = np.append(np.bitwise_not(marks[index]), np.uint32(0))
            lacks = np.bitwise_or.reduceat(missing, bounds[:-1]) if len(bounds) > 1 else missing[:0]
            yield ids[place], np.append(0, ends)[bounds], np.bitwise_not(np.where(np.diff(bounds) > 0, lacks, 0).astype(np.uint32))
