"""Transducer encoding against the tokenizer library, and streamed decoding, on made-up texts and whole documents."""

import os
import random

import pyarrow.parquet as pq
import pytest
import regex

from ordermart.llm import byte_tokens, packing
from ordermart.llm.jobs import rank_file

SPLIT = regex.compile(packing.SPLIT_PATTERN)


@pytest.fixture(scope="module")
def machines():
    return byte_tokens.load_transducer(rank_file()), packing.load_tokenizer(rank_file())


def made_up_pieces(n):
    rng = random.Random(3)
    for i in range(n):
        letters = ("etaoinshr lu", "a =-\n", "aab", "éüß€ 漢字🙂‍")[i % 4]
        yield "".join(rng.choice(letters) for _ in range(rng.randint(1, 60)))


def test_pieces_equal_the_library(machines):
    mine, library = machines
    for piece in made_up_pieces(4000):
        assert list(mine.encode(piece.encode())) == library._core_bpe.encode_single_piece(piece.encode()), piece


def test_whole_documents_equal_the_library(machines, data_dir):
    mine, library = machines
    texts = pq.read_table(os.path.join(data_dir, "sf0.01", "documents.parquet"), columns=["text"])["text"].to_pylist()
    for text in texts:
        assert mine.encode_text(text or "", SPLIT).tolist() == library.encode_ordinary(text or "")


def test_long_pieces_are_emitted_as_they_settle(machines, monkeypatch):
    mine, library = machines
    for every in (1, 7, 4096):
        monkeypatch.setattr(byte_tokens, "SETTLE_EVERY", every)
        for piece in ["ab" * 5000, "x" * 9000, *made_up_pieces(200)]:
            assert list(mine.encode(piece.encode())) == library._core_bpe.encode_single_piece(piece.encode())


def test_results_do_not_depend_on_kept_states(machines, monkeypatch):
    mine, library = machines
    monkeypatch.setattr(byte_tokens, "MAX_MOVES", 50)
    monkeypatch.setattr(byte_tokens, "MAX_WORDS", 10)
    for text in made_up_pieces(300):
        assert mine.encode_text(text, SPLIT).tolist() == library.encode_ordinary(text)
    assert len(mine.moves) <= 50
    mine.forget()


def test_long_pieces_do_not_depend_on_kept_states(machines, monkeypatch):
    mine, library = machines
    mine.forget()
    monkeypatch.setattr(byte_tokens, "MAX_MOVES", 50)
    for piece in ["ab" * 500, *made_up_pieces(300)]:
        assert list(mine.encode(piece.encode())) == library._core_bpe.encode_single_piece(piece.encode())
        assert len(mine.moves) <= 50
    mine.forget()


def test_words_that_differ_in_their_last_byte_share_all_states(machines):
    mine, library = machines
    mine.forget()
    found = []
    for last in "abcdefgh":  # made-up words
        piece = f" qzxvkwpj{last}".encode()
        assert list(mine.encode(piece)) == library._core_bpe.encode_single_piece(piece)
        found.append(len(mine.states))
    assert len(set(found)) == 1


def test_new_words_are_encoded_together_without_states(machines):
    mine, library = machines
    mine.forget()
    mine.words.clear()
    texts = [*made_up_pieces(900), "", "z" * 64, "aab" * 21]
    for text, ids in zip(texts, mine.encode_texts(texts, SPLIT), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
    assert not mine.moves


def test_splitter_finds_the_matches_of_the_pattern():
    rng = random.Random(5)  # made-up text of all kinds of characters
    for top in (0x250, 0xD800, 0x20000):
        characters = [chr(c) for c in range(top) if not 0xD800 <= c < 0xE000]
        for _ in range(100):
            text = "".join(rng.choice(characters) + rng.choice(("'s", "'re", " ", " \n", "\x1c", "a", "1", " '", "")) for _ in range(200))
            for pattern in (packing.SPLIT_PATTERN, r"\p{Lu}|[^\p{Lu}]+"):
                assert byte_tokens.Splitter(pattern).findall(text) == regex.findall(pattern, text)


def test_columns_round_trip(spark, machines):
    texts = [None, "", " ", "\r\n\t\x00", "don't <|endoftext|> stop", "x" * 50_000, "é🙂" * 9000, *made_up_pieces(900)]
    rows = [(i, t, "clash") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)
    found = byte_tokens.decode_texts(byte_tokens.encode_texts(docs, rank_file()), rank_file()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row["doc_id"]][1] or ""
        assert row["token_ids"] == machines[1].encode_ordinary(text)
        assert row["decoded"] == text
    empty = byte_tokens.encode_texts(docs.where("false"), rank_file())
    assert byte_tokens.decode_texts(empty, rank_file()).collect() == []


def test_stream_holds_back_unfinished_characters():
    tokens = {i: bytes([i]) for i in range(256)}
    blocks = [[byte] for byte in "a€🙂".encode()]
    assert list(byte_tokens.decode_stream(tokens, blocks)) == ["a", "", "", "€", "", "", "", "🙂", ""]
    assert "".join(byte_tokens.decode_stream(tokens, [[0x61, 0xFF], [0xE2, 0x82]])) == "a��"
