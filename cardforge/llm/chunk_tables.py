"""Token ids of whole texts from a table of distinct chunks.

A chunk is a space and the run of other characters after it.  Where no vocabulary entry reaches
from one chunk into the next, the ids of a text are the ids of its chunks end to end, so each
distinct chunk is segmented once by the tokenizer's own library and its ids are joined back by
position.  A text for which chunks are not certain to be independent goes to the library whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space before a space may form one token with it, and so may a space at either end of a text.
_JOINED_SPACE = r"\A\z|\A | \z|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "

# Latin letters, then what begins with another ASCII character: byte-level pre-tokens end between the two.
_LETTERS_FIRST = r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<rest>[\x00-@\[-`{-\x7f].*)$"

_loaded: dict[tuple, "ChunkTable"] = {}


class ChunkTable:
    """Ids of distinct chunks for one tokenizer, as little-endian unsigned integers."""

    # Distinct chunks that one Python worker remembers before it starts afresh.
    most = 1_200_000
    dtype = np.dtype("<u4")

    def __init__(self):
        self.known: dict[str, bytes] = {"": b""}

    def whole(self, texts: list[str]) -> list[int]:
        """Positions of the texts whose chunks may depend on each other."""
        return list(range(len(texts)))

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode_chunks(self, words: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode_first(self, words: list[str]) -> list[bytes]:
        """Ids of words that begin a text."""
        return self.encode_chunks(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        out: list = [None] * len(texts)
        whole = self.whole(texts)
        for i, ids in zip(whole, self.encode_whole([texts[i] for i in whole])):
            out[i] = ids
        rest = [i for i in range(len(texts)) if out[i] is None]
        heads, tails = [], []
        for i in rest:
            head, _, tail = texts[i].partition(" ")
            heads.append(head)
            tails.append(tail)
        # Arrow finds the batch's distinct words and lays their ids end to end; a text is one slice of them.
        split = pc.split_pattern(pa.array(tails, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        coded = self.ids_of(words.dictionary).take(words.indices)
        _, offsets, data = coded.buffers()
        edges = np.frombuffer(offsets, np.int64, len(coded) + 1)[split.offsets.to_numpy()].tolist() if rest else []
        data = memoryview(data or b"")
        for i, head, start, end in zip(rest, self.encode_first(heads), edges, edges[1:]):
            out[i] = head + data[start:end]
        return out

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of words that follow a space; the empty word has none."""
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) > self.most:
            self.known = {"": b""}
        for i, ids in zip(missing, self.encode_chunks([distinct[i] for i in missing])):
            found[i] = self.known[distinct[i]] = ids
        return pa.array(found, pa.large_binary()).take(words.indices)


class ByteLevelTable(ChunkTable):
    """Byte-level BPE whose pre-tokens begin with at most one space."""

    def __init__(self, model: bytes):
        # Tasks already keep every core busy; the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(model.decode())
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.leads = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])

    def whole(self, texts):
        return pc.indices_nonzero(pc.match_substring_regex(pa.array(texts, pa.large_string()), _JOINED_SPACE)).to_pylist()

    def encode_whole(self, texts):
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in coded]

    encode_first = encode_whole

    def ids_of(self, words):
        """Words often differ only in what follows their letters, so each distinct half is encoded once."""
        halves = pc.extract_regex(words, _LETTERS_FIRST)
        none = pa.scalar("", words.type)
        # A space, which no word has, marks second halves.
        rest = pc.binary_join_element_wise(pa.scalar(" ", words.type), pc.struct_field(halves, "rest"), none)
        first = super().ids_of(pc.coalesce(pc.struct_field(halves, "letters"), words))
        return pc.binary_join_element_wise(first, super().ids_of(pc.coalesce(rest, none)), pa.scalar(b"", first.type))

    def encode_chunks(self, words):
        """Second halves are encoded behind a letter, whose ids are then taken off."""
        coded = self.encode_joined(["a" + word[1:] if word[0] == " " else word for word in words])
        letter = len(self.encode_whole([" a"])[0])
        return [ids[letter:] if word[0] == " " else ids for word, ids in zip(words, coded)]

    def encode_joined(self, words: list[str]) -> list[bytes]:
        """Many chunks at a time: each begins at the one token that leads with a space."""
        out: list[bytes] = []
        for at in range(0, len(words), 64):
            part = words[at : at + 64]
            ids = np.array(
                self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, self.dtype
            )
            starts = np.flatnonzero(self.leads[ids]) if len(ids) else ids
            if len(starts) == len(part):
                raw, size = ids.tobytes(), self.dtype.itemsize
                edges = [*(starts * size).tolist(), len(raw)]
                out += [raw[a:b] for a, b in zip(edges, edges[1:])]
            else:
                out += self.encode_whole([" " + word for word in part])
        return out


class PieceTable(ChunkTable):
    """SentencePiece: spaces become markers, which begin pieces but never end or split them."""

    most = 200_000

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        self.crossing = any(re.search("[^▁]▁", piece) for piece in pieces)

    def whole(self, texts):
        return [
            i for i, text in enumerate(texts)
            if self.crossing or "  " in text or text[-1:] in ("", " ") or text[0] == " " or "▁" in text
        ]

    def encode_whole(self, texts):
        return [np.array(ids, "<u4").tobytes() for ids in self.processor.encode(texts, num_threads=1)]

    encode_chunks = encode_whole


def table_for(kind: type[ChunkTable], model: bytes) -> ChunkTable:
    """The worker's table for a tokenizer; it lasts as long as the worker."""
    key = (kind.__name__, hash(model))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = kind(model)
    return _loaded[key]


def read_model(path: str) -> bytes:
    """A tokenizer file, read once where the job is planned and sent to the workers."""
    with open(path, "rb") as file:
        return file.read()
