import itertools
import os
import random
import struct

import pytest
import sentencepiece

from obsflow.llm import pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def transducer(model_path):
    with open(model_path, "rb") as file:
        return pieces.Transducer(file.read())


def odd_texts():
    rng = random.Random(4)
    letters = "abcdeihtn  \n\t.,0123éßñ語\U0001F600▁́<>/"
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(1500)]
    syllables = ["th", "er", "ing", "tion", "ou", "Ent", "schaft", "ée", "ll", "ña"]
    made += [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 7))) for _ in range(20)) for _ in range(500)]
    return made + ["", " ", "   a", "a   ", "<s> </s> <0x0A>", "\r\n\x00", "x" * 3000, "aaaaaaa " * 300, "　"]


def test_ids_equal_the_library(transducer, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in odd_texts():
        ids = transducer.encode(text).tolist()
        assert ids == library.encode(text), text
        assert transducer.decode(ids) == text.replace("▁", " ")


def test_unigram_path_is_the_lightest(model_path):
    # A made-up model: every way to cut the text is tried against the path found.
    def field(number, value):
        return bytes([number * 8 + 2, len(value)]) + value

    weights = {"a": 2.5, "b": 2.0, "ab": 3.0, "ba": 4.1, "aba": 5.5, "bb": 2.2, "▁a": 3.0, "▁": 1.0}
    listed = b"".join(field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", -w)) for p, w in weights.items())
    listed += b"".join(field(1, field(1, f"<0x{k:02X}>".encode()) + b"\x18\x06") for k in range(256))
    found = pieces.Transducer(listed + field(3, b"\x20\x00"))
    for text in map("".join, itertools.product("ab", repeat=6)):
        cuts = ([text[i:j] for i, j in zip((0, *c), (*c, 6))] for n in range(6) for c in itertools.combinations(range(1, 6), n))
        best = min(sum(weights[p] for p in c) for c in cuts if all(p in weights for p in c))
        assert abs(sum(weights[p] for p in found.shortest_path(text)) - best) < 1e-9


def test_columns_and_odd_rows(spark, model_path):
    with open(model_path, "rb") as file:
        model = file.read()
    rows = [(1, "Hello wörld", [7]), (1, "Hello wörld", [7]), (2, None, None), (None, "", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids array<long>")
    got = pieces.decode(pieces.encode(docs, model), model).collect()
    assert sorted((str(r.doc_id), r.decoded, r.piece_ids is None) for r in got if r.decoded is not None) == [
        ("1", "Hello wörld", False), ("1", "Hello wörld", False), ("None", "", False)]
    assert [r.piece_ids for r in got if r.doc_id == 2] == [None]
    assert pieces.encode(docs.limit(0), model).count() == 0
