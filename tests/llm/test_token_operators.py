"""Token ids against the tokenizers' own libraries, and exact round trips through files."""

import os

import numpy as np
import pyarrow as pa
import pytest

from cardforge.llm import token_files
from cardforge.llm.chunk_tables import ByteLevelTable, PieceTable, read_model
from cardforge.llm.piece_ids import encode_pieces
from cardforge.llm.texts import steps


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_files_return_the_library_ids_in_order(odd_docs, no_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = token_files.tokenize_to_files(odd_docs, path("byte_bpe_50k.json"), end_id=2).collect()
    want = sorted(library.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in odd_docs.collect())
    assert sorted(np.frombuffer(r["token_ids"], "<u4").tolist() for r in got) == want
    got.sort(key=lambda r: r["start"])
    starts = np.cumsum([0] + [r["n_tokens"] for r in got])
    assert [r["start"] for r in got] == starts[:-1].tolist()
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids)
    assert token_files.tokenize_to_files(no_docs, path("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 40, 3000])
def test_codes_are_limited_complete_and_decodable(size):
    random = np.random.default_rng(size)
    counts = np.zeros(size * 2, np.int64)
    counts[::2] = (random.pareto(0.4, size) * 10 + 1).clip(max=1e12)
    lengths = token_files.code_lengths(counts, longest=12)
    used = lengths[lengths > 0].astype(int)
    assert (lengths > 0).sum() == size and used.max() <= 12
    assert (2.0**-used).sum() == 1 or size == 1
    bounds = np.array([0, 0, 700, 701, 5000])
    ids = random.integers(0, size, 5000) * 2
    payloads, blocks = token_files.pack(ids, bounds, token_files.canonical_codes(lengths), lengths)
    assert token_files.Decoder(lengths).decode(payloads, blocks, np.diff(bounds)).tolist() == ids.tolist()


def test_pieces_equal_the_library(odd_docs, no_docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for r in encode_pieces(odd_docs, path("piece_bpe_32k.model")).collect():
        want = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == want
        assert (r["n_tokens"], r["decoded"]) == (len(want), library.decode(want))
    assert encode_pieces(no_docs, path("piece_bpe_32k.model")).count() == 0


def test_words_split_at_their_letters_have_the_library_s_ids():
    texts = [
        "", "a", " a", "one", "don't stop. The end.", "x\n\nThe y.\n\nZed", "a naïve× word÷ ɏa. ʰb,x aª, µm,",
        "12ab, ab12 a_b it'S we'll''", "a <|endoftext|>b c,<|endoftext|>", "日本, 語a b,日本", "a\x00b c\x00 d\x7f.", "a \t b",
        "a\u2003 b", "a\x85 b",
    ]
    for kind, file in ((ByteLevelTable, "byte_bpe_50k.json"), (PieceTable, "piece_bpe_32k.model")):
        table = kind(read_model(path(file)))
        assert table.encode([]) == []
        assert table.encode(texts) == table.encode_whole(texts)
        table.most = 1  # the table starts afresh between batches
        assert [table.encode([text])[0] for text in texts] == table.encode_whole(texts)


def test_token_files_look_a_word_up_once_in_several_megabytes():
    batch = pa.record_batch({"text": ["word " * 200_000] * 5 + [None, "last"]})
    parts = list(steps(batch, size=token_files.ENCODED_BYTES))
    assert len(parts) == 1 and parts[0].equals(batch)
    assert [len(part) for part in steps(batch, size=2_000_000)] == [2, 2, 3]
