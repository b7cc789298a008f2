"""Byte-level BPE token ids of many texts at once.

The vocabulary comes from a ``tokenizers`` file and ``tiktoken`` applies it; both
give the same ids.  Byte-level BPE never merges across the border between a
non-space character and a blank, so a text's ids are the ids of its blank-led words
in a row.  Words repeat a lot: each distinct word of a batch is encoded once, and
the ids of the texts are gathered from there in numpy.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Where white space does not stand alone between two words or lies at an end of the text.
SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}]"
UNUSUAL_SPACE = rf"^{SPACE}|{SPACE} | {SPACE}|{SPACE}$"


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level BPE files write each byte: printable ones as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BatchTokenizer:
    """Token ids of whole texts from the vocabulary in ``path``; an added token in a text gives its own id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in self.added}
        self.coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.added)
        self.size_of = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for word, i in ranks.items():
            self.size_of[i] = len(word)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode_ordinary(text), dtype=np.uint32)

    def encode_whole(self, text: str) -> np.ndarray:
        """Like ``encode``, but the text is first split at added tokens."""
        return np.array(self.coder.encode(text, allowed_special="all"), dtype=np.uint32)

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """One id array per text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        # White space is cut by what stands beside it, so texts where a blank meets more of it are encoded whole.
        # So are texts with added tokens, which may lie within a word.
        whole = pc.match_substring_regex(texts, UNUSUAL_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        borders = words.offsets.to_numpy().astype(np.int64)
        borders -= borders[0]
        coded = words.flatten().dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = coded.dictionary

        one = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct)
        inner = self.encode(" " + (pc.binary_join(one, " ")[0].as_py() or "")) if len(distinct) else np.empty(0, np.uint32)
        sizes = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        token_ends = np.cumsum(self.size_of[inner])
        word_ends = np.searchsorted(token_ends, np.cumsum(sizes), side="left") + 1

        # The first word of a text has no blank before it.
        firsts = borders[:-1]
        opening = [self.encode(w.as_py()) for w in distinct.take(pa.array(index[firsts]))]
        index[firsts] = len(distinct) + np.arange(len(firsts))
        counts = np.concatenate([np.diff(word_ends, prepend=0), np.fromiter(map(len, opening), np.int64, len(opening))])
        flat = np.concatenate([inner, *opening])

        starts, each = np.cumsum(counts) - counts, counts[index]
        ends = np.cumsum(each)
        tokens = flat[np.repeat(starts[index] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[borders]
        whole = whole.to_numpy(zero_copy_only=False)
        return [self.encode_whole(texts[i].as_py()) if whole[i] else tokens[cuts[i] : cuts[i + 1]] for i in range(len(texts))]


_tokenizers: dict[str, BatchTokenizer] = {}


def batch_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer for a path, loaded once per Python process."""
    if path not in _tokenizers:
        _tokenizers[path] = BatchTokenizer(path)
    return _tokenizers[path]
