"""Byte-pair encoding that shares the work of words with equal beginnings, and decoding.

A token border in the encoding of a word splits it into two parts that no merge joined, so the
part before the last token is encoded as it would be alone. The last token of every prefix thus
tells the whole encoding. The distinct words of a batch, in sorted order, are the leaves of a trie
from left to right. Going down from the node where a word leaves its predecessor, each new node's
last token is found from those above it; the nodes they share are done once.

Which token can follow which is decided by the vocabulary's merges, once for each pair met.
"""

from __future__ import annotations

import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from renewcast.llm.words import encode_pieces, find_words, text_chunks

# Stands for the vocabulary's end-of-word suffix; byte-level words never hold this character.
END = "\ue000"
KNOWN_WORDS = 500_000
VISIBLE = re.compile(rb"[!-~]+")
# How the tokenizer cuts visible ASCII text; anything else is cut by the tokenizer itself.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class TrieBpe:
    """Encodes words by a BPE vocabulary with an end-of-word suffix, read from a file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        self.library = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        parsed = json.loads(tokenizer_json)
        suffix = parsed["model"]["end_of_word_suffix"]
        self.special = re.compile(b"|".join(re.escape(t["content"].encode()) for t in parsed["added_tokens"]) or rb"(?!)")

        def marked(token: str) -> str:
            return token[:-len(suffix)] + END if token.endswith(suffix) and token != suffix else token

        self.ids = {marked(token): i for token, i in parsed["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.ranks = {(marked(a), marked(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.built = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.longest = max(map(len, self.ids))
        self.follows: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # by the token before
        self.words: dict[str, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by merging the pair of lowest rank, leftmost first, until none is left."""
        never = len(self.ranks)
        parts = [*text[:-2], text[-2:]] if text.endswith(END) else list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, never) for pair in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == never:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, before: str, token: str) -> bool:
        """Whether no merge ever joins the ends of two tokens that stand side by side.

        Goes back through the merges that built the two, the latest first, and looks at the pair that met at
        the border until then. Of merges of one rank, the left one comes first.
        """
        if not before:
            return self.merge(token) == [token]
        left, right, until = before, token, len(self.ranks)
        while self.ranks.get((left, right), until) >= until:
            built_left, built_right = self.built.get(left), self.built.get(right)
            if built_right and (not built_left or built_right[0] >= built_left[0]):
                until, right = built_right[0] + 1, built_right[1]
            elif built_left:
                until, left = built_left[0], built_left[2]
            else:
                return True
        return False

    def _last_token(self, word: str, end: int, last: list[str], begun: int) -> str:
        """The last token of ``word[:end]``, given the last tokens of all its prefixes.

        Only one token fits. It mostly begins where that of the prefix before did, at ``begun``, or later.
        """
        ids, follows = self.ids, self.follows
        for starts in (range(begun, end), range(begun - 1, max(0, end - self.longest) - 1, -1)):
            for start in starts:
                token = word[start:end]
                if token in ids:
                    before = last[start]
                    fits = follows[before].get(token)
                    if fits is None:
                        fits = follows[before][token] = self.can_follow(before, token)
                    if fits:
                        return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1:end]!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of each distinct word, in sorted order."""
        before, last = "", [""]  # last[n] is the last token of the first n characters
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(len(last), len(word)):
                last.append(self._last_token(word, end, last, end - 1 - len(last[-1])))
            # The last character counts together with the end of the word.
            token, end, ids = self._last_token(word + END, len(word) + 1, last, len(word) - 1 - len(last[len(word) - 1])), len(word) + 1, []
            while end:
                ids.append(self.ids[token])
                end -= len(token)
                token = last[end]
            yield word, ids[::-1]
            before = word

    def _words(self, piece: bytes) -> list[str]:
        if VISIBLE.fullmatch(piece):
            return ASCII_WORDS.findall(piece.decode().lower())
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece.decode()))]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of texts without white space, as little-endian 32-bit numbers."""
        if len(self.pieces) > KNOWN_WORDS:  # caches only: what comes again is encoded again
            self.words.clear()
            self.pieces.clear()
        new = {piece: self._words(piece) for piece in pieces if piece not in self.pieces and not self.special.search(piece)}
        missing = {w for words in new.values() for w in words if w not in self.words}
        self.words.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in self.encode_words(missing))
        self.pieces.update((piece, b"".join([self.words[w] for w in words])) for piece, words in new.items())
        for piece in pieces:
            if piece not in self.pieces:
                self.pieces[piece] = np.array(self.library.encode(piece.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return [self.pieces[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
        """Yield (first row, ids of each text) for runs of rows; the tokenizer drops white space, so texts are cut there first."""
        for first, data, offsets in text_chunks(texts):
            starts, ends = find_words(data, offsets)
            index, values = encode_pieces(data, starts, ends)
            encoded = self._encode_pieces(values.to_pylist())
            parts = [encoded[i] for i in index.tolist()]
            at = np.searchsorted(starts, offsets).tolist()
            yield first, [b"".join(parts[a:b]) for a, b in zip(at[:-1], at[1:])]


class Decoder:
    """Spells out ids as the ``tokenizers`` library does, special tokens included."""

    def __init__(self, tokenizer_json: str):
        self.library = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.names = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.library.decoder is None:
            return " ".join([self.names[i] for i in numbers])
        return self.library.decode(numbers, skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ids (little-endian 32-bit numbers), without special tokens added.

    With ``decoded``, also the text that the ids decode to. Null and empty texts have no ids. Special
    tokens that a text spells out get their ids. Other columns of ``docs`` are ignored; repeated rows are
    encoded each.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, decoder = TrieBpe(tokenizer_json), Decoder(tokenizer_json)
        for batch in batches:
            for first, ids in bpe.encode(batch.column("text")):
                columns = {"doc_id": batch.column("doc_id").slice(first, len(ids)), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                           "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(map(decoder.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the vocabulary spells for the stored ``ids``; null ids give an empty text."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer_json)
        for batch in batches:
            texts = pa.array((decoder.decode(x.as_py() or b"") for x in batch.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
