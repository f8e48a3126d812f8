"""Token output against the tokenizer libraries themselves, and exact round trips."""

import hashlib
import importlib
import pkgutil
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import stormcast.llm
from stormcast.llm.packing import pack_documents, pack_lengths
from stormcast.llm.pieces import CharacterMap, PieceEncoder, encode_pieces, piece_digests
from stormcast.llm.range_coder import decode_block, encode_block
from stormcast.llm.token_files import read_token_files, write_token_files
from stormcast.llm.tokens import TextEncoder, tokenizer_path
from stormcast.session import ship_code_to_workers

TEXTS = ["Hello there, hello world", "", None, "a  b", " lead", "trail ", "x\n y\n \nz", "tab\t next", "élan ▁ ▁▁ mark",
         "  wide　space", "don't stop", "日本 語 🙂 ok", "<|endoftext|> <s> </s>", "word " * 300, "\x00\x1c a"]


PIECES = ["don't", "l'eau", " ", "  ", "\n", "\n\n", ".\n", "word", "É", "e\u0301", "²", "ß", "--", "_x", "3.14", "A", "\t", "'", "'s",
          "’s", "\r\n", "İ", "日本", "a\xadb", "µ", "\x85", "\xa0", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        library, encoder = Tokenizer.from_str(content := file.read()), TextEncoder(content)
    rng = random.Random(4)
    for text in TEXTS + ["".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(4000)]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), text


def test_functions_can_be_sent_to_workers_without_the_package(spark, tmp_path):
    ship_code_to_workers()
    for module in pkgutil.iter_modules(stormcast.llm.__path__, "stormcast.llm."):
        cloudpickle.dumps([f for f in vars(importlib.import_module(module.name)).values() if callable(f)])
    write_token_files(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), str(tmp_path / "one"),
                      tokenizer_path("byte_bpe_50k.json"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "one")).count() == 1


@pytest.mark.parametrize("n", [0, 1, 2, 600, 5000])
def test_block_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 50257
    assert (decode_block(encode_block(ids, 50257)) == ids).all()


def test_recurring_ids_take_few_bits_and_damage_is_noticed():
    block = encode_block(np.tile(np.arange(40), 1000), 50257)
    assert len(block) < 40_000 / 4
    with pytest.raises(ValueError):
        decode_block(block[:-9] + bytes([block[-9] ^ 1]) + block[-8:])


def test_token_files_give_back_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(len(TEXTS) - i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(docs, str(tmp_path / "files"), path, end_id=0, block_ids=50)
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect())
    with open(path, encoding="utf-8") as file:
        encoder, start = TextEncoder(file.read()), 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        ids = encoder.whole(text or "") + bytes(4)
        assert np.array(row["ids"], "<u4").tobytes() == ids
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_sequences_are_full_and_gapless(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 7 % 90)) for i in range(200)] + [(500, None), (501, "a " * 333)],
                                 "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=100).collect()
    bins = {}
    for row in rows:
        bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert {row["doc_id"] for row in rows} == {*range(200), 500, 501}
    assert len(bins) <= sum(row["length"] for row in rows) / 100 + 2


def test_smallest_piece_gives_way_to_two_that_fill_the_gap():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    assert pack_lengths(counts, 10)[0] == ([6, 2, 2], 1)


def test_pieces_and_spans(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = PieceEncoder(open(tokenizer_path("piece_bpe_32k.model"), "rb").read())
    for row in encode_pieces(docs, tokenizer_path("piece_bpe_32k.model")).collect():
        text = TEXTS[row["doc_id"]] or ""
        source, bounds = text.encode(), row["bounds"]
        assert row["ids"] == model.model.encode(text, add_eos=True)
        assert b"".join(source[a:b] for a, b in zip(bounds, bounds[1:])) == source
        if text.isascii() and text.isprintable():
            names = [model.model.id_to_piece(i).replace("▁", " ").strip() for i in row["ids"][:-1]]
            assert [source[a:b].decode().strip() for a, b in zip(bounds, bounds[1:])] == names


def test_sections_give_the_same_pieces_as_the_whole_text():
    content = open(tokenizer_path("piece_bpe_32k.model"), "rb").read()
    whole, cut = PieceEncoder(content), PieceEncoder(content, section=3)
    rng = random.Random(5)
    for text in TEXTS + [rng.choice(["", " "]).join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(1000)]:
        ids, bounds = whole.whole(text or "")
        found, places = cut.encode(text)
        assert found.tolist() == ids.tolist() == whole.model.encode(text or "")
        assert places.tolist() == bounds.tolist()
    assert list(cut._sections("one two  three ▁ four five")) == ["one", "two  three ▁ four", "five"]


def test_recurring_words_are_encoded_once(monkeypatch):
    encoder = PieceEncoder(open(tokenizer_path("piece_bpe_32k.model"), "rb").read(), together=2000)
    texts = TEXTS + ["the same\nfew words, again and again"] * 200 + [None, "日本 the few 🙂 \nwords"]
    expected, seen, whole = [encoder.whole(text or "") for text in texts], [], encoder.whole
    monkeypatch.setattr(encoder, "whole", lambda text: seen.append(text) or whole(text))
    for (ids, bounds), (found, places) in zip(expected, encoder.encode_all(pa.array(texts)), strict=True):
        assert found.tolist() == ids.tolist() and places.tolist() == bounds.tolist()
    assert sum(map(len, seen)) < sum(len(text or "") for text in texts) / 2
    assert not list(encoder.encode_all(pa.array([], pa.string())))


def test_digests_of_null_empty_and_repeated_rows(spark):
    rows = [(1, "a  b\n c"), (1, "a  b\n c"), (1, "other"), (2, None), (None, ""), (3, "日本 🙂 " * 50)]
    model = PieceEncoder(open(tokenizer_path("piece_bpe_32k.model"), "rb").read()).model
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for key, text in rows:
        ids = model.encode(text or "", add_eos=True)
        expected.append((key, len(ids), len((text or "").encode()), sha(" ".join(map(str, ids))), sha(model.decode(ids))))
    found = piece_digests(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path("piece_bpe_32k.model"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_longest_entry_of_a_character_map():
    """A trie made up for the test: 'a' -> 'x', 'ab' -> 'y'."""
    units = [0] * 1024
    unit = lambda label, leaf, offset: label | leaf << 8 | offset << 10
    units[0] = unit(0, 0, 256)
    units[256 ^ 97] = unit(97, 1, 256 ^ 97 ^ 512)      # children of 'a' are at 512
    units[512] = 1 << 31 | 0                           # value of 'a': form at 0
    units[512 ^ 98] = unit(98, 1, 512 ^ 98 ^ 768)
    units[768] = 1 << 31 | 2
    trie = np.array(units, "<u4").tobytes()
    found = CharacterMap(len(trie).to_bytes(4, "little") + trie + b"x\0y\0")
    assert found.longest(b"abc", 0) == (2, b"y") and found.longest(b"ac", 0) == (1, b"x")
    assert found.longest(b"b", 0) is None
