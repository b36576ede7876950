"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

BPE merges neighbouring tokens, the lowest rank first. Whether two tokens can stand
side by side in a finished encoding depends on these two alone: no merge may cross the
border between them while both are being built. So the encodings are the paths of a
nondeterministic transducer that reads bytes, guesses where tokens end, and only lets
a token follow one that it can stand beside. Every prefix of the input has one encoding.

``Transducer`` makes this machine deterministic while it runs. A state is the set of
guesses still open: where a longer token may have begun, and which token stands before
it. Each move tells the last token of the input read so far. What all open guesses have
in common can no longer change and is emitted, at most the longest token behind the
input. States and moves are kept for the next text, and dropped together when there are
too many of them.

Most new words would need new states that no other word uses. ``SideBySide`` therefore runs
the nondeterministic machine on all new words of some texts together: it follows their
guesses in arrays and keeps no states. Only long pieces go through the deterministic one.

Decoding is a stream too: bytes of tokens go through an incremental UTF-8 decoder that
holds back the start of a character until the token with its end arrives.
"""

from __future__ import annotations

import array
import base64
import codecs
import functools
import gc
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.packing import SPLIT_PATTERN

NEVER = 1 << 60  # a rank above all others
START = -1  # stands before the first token
MAX_MOVES = 150_000  # moves kept by one transducer, about 50 MB; as many guesses and token pairs
MAX_WORDS = 300_000  # encoded words kept beside them, about 60 MB
LONG = 64  # characters; longer pieces hardly come again, so they are not kept
BLOCK = 250_000  # characters of text whose new words are encoded together
SETTLE_EVERY = 4096  # bytes of a long piece after which settled tokens are emitted
DECODED_TOKENS = 65_536  # tokens decoded at a time
ROWS = 256  # rows whose results are sent back together; Spark's own batches can hold 100 MB of text

State = tuple[int, ...]  # numbers of open guesses


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in sorted keys, and whether it is there at all."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class SideBySide:
    """Runs the transducer on many short pieces at once, without keeping states."""

    def __init__(self, ranks: dict[bytes, int], parts: Callable[[int], tuple[int, int] | None]):
        # Beginnings of tokens are numbered by length, then bytes, so a longer one's number follows from its place in `steps`.
        begins = sorted({token[:n] for token in ranks for n in range(1, len(token) + 1)}, key=lambda begun: (len(begun), begun))
        numbers = {begun: number for number, begun in enumerate(begins, 1)} | {b"": 0}
        self.steps = np.array([numbers[begun[:-1]] << 8 | begun[-1] for begun in begins])
        self.rank = np.array([START, *[ranks.get(begun, START) for begun in begins]])
        self.n = max(ranks.values()) + 1
        self.size = np.zeros(self.n, np.int64)
        self.left, self.right = np.zeros((2, self.n), np.int64)
        merges = []
        for token, rank in ranks.items():
            self.size[rank] = len(token)
            pairs = [(ranks[token[:n]], ranks[token[n:]]) for n in range(1, len(token)) if token[:n] in ranks and token[n:] in ranks]
            if len(token) > 1:
                self.left[rank], self.right[rank] = pairs[0] if len(pairs) == 1 else parts(rank)
            merges += [(left * self.n + right, rank) for left, right in pairs]
        self.pairs, self.merged = np.array(sorted(merges), np.int64).reshape(-1, 2).T.copy()
        self.made = np.where(self.size > 1, np.arange(self.n), START)  # the merge that made a token; none for a single byte

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each right token can follow the left one: undo their merges, latest first, and
        look for one across the border that would have come before."""
        fit, at, undone = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), NEVER)
        while len(at):
            place, known = _find(self.pairs, left * self.n + right)
            across = known & (self.merged[place] < undone)
            fit[at[across]] = False
            from_left = self.made[left] > self.made[right]
            more = np.flatnonzero(~across & (np.maximum(self.made[left], self.made[right]) != START))
            at, left, right, from_left = at[more], left[more], right[more], from_left[more]
            undone = np.where(from_left, left, right + 1)  # of two merges with the same rank, the one further left comes first
            left, right = np.where(from_left, self.right[left], left), np.where(from_left, right, self.left[right])
        return fit

    def _tokens_within(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens of two or more bytes in the pieces: first byte, last byte and rank."""
        first = last = np.arange(len(data))
        begun, found = np.zeros(len(data), np.int64), []
        while len(first):
            place, known = _find(self.steps, begun << 8 | data[last])
            first, last, begun = first[known], last[known], place[known] + 1
            ends = (self.rank[begun] != START) & (last > first)
            found.append((first[ends], last[ends], self.rank[begun[ends]]))
            more = last + 1 < stops[first]
            first, last, begun = first[more], last[more] + 1, begun[more]
        first, last, rank = map(np.concatenate, zip(*found, strict=True))
        return first, last, rank

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, none of them empty, as 32-bit integers."""
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        stops = np.cumsum(sizes)
        offset = np.arange(len(data)) - np.repeat(stops - sizes, sizes)
        first, last, rank = self._tokens_within(data, np.repeat(stops, sizes))

        # The token that ends at each byte: the longer one that fits, or else the byte itself.
        endings = self.rank[_find(self.steps, data)[0] + 1]
        order = np.argsort(offset[last], kind="stable")
        for group in np.split(order, np.cumsum(np.bincount(offset[last]))[:-1]):
            begins, ends, ranks = first[group], last[group], rank[group]
            fit = offset[begins] == 0
            inner = np.flatnonzero(~fit)
            fit[inner] = self.fits(endings[begins[inner] - 1], ranks[inner])
            endings[ends[fit]] = ranks[fit]

        on_path, at = np.zeros(len(data), bool), stops - 1
        while len(at):
            on_path[at] = True
            size = self.size[endings[at]]
            at = (at - size)[offset[at] >= size]
        ids = endings[on_path].astype(np.int32).tobytes()
        bounds = [0, *(4 * np.cumsum(on_path)[stops - 1]).tolist()]
        return [ids[start:stop] for start, stop in itertools.pairwise(bounds)]


class Transducer:
    """Encodes bytes with the merges of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begins = {token[:n] for token in ranks for n in range(1, len(token))}
        self.parts = functools.cache(self._parts)
        self.edge = functools.cache(self._edge)
        self.fits = functools.lru_cache(MAX_MOVES)(self._fits)
        self.side_by_side = SideBySide(ranks, self._parts)
        self.words: dict[str, bytes] = {}  # ids as 32-bit integers
        self.forget()

    def forget(self) -> None:
        """Drop the states found so far. Only speed depends on them."""
        self.guesses: dict[tuple[int, bytes], int] = {(START, b""): 0}
        self.open: list[tuple[int, bytes]] = [(START, b"")]  # the last token and what has begun since, by number
        self.grown: dict[int, tuple[int | None, int | None]] = {}
        self.numbers: dict[State, int] = {(0,): 0}
        self.states: list[State] = [(0,)]
        self.moves: dict[int, tuple[int, int]] = {}

    def _parts(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token; none for a single byte."""
        token = self.tokens[rank]
        if len(token) == 1:
            return None
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(left + right, NEVER) for left, right in itertools.pairwise(parts)]
            best = merges.index(min(merges))
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stood at one edge of a token while it was built, latest first,
        each with the rank of the merge that ended it."""
        found, ended = [(self.tokens[rank], NEVER)], rank
        while (parts := self.parts(ended)) is not None:
            found.append((self.tokens[parts[side]], ended))
            ended = parts[side]
        return found

    def _fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: no merge across the border comes first.

        Of two merges with the same rank, the one further left comes first.
        """
        if left == START:
            return True
        rights, ranks = self.edge(right, 0), self.ranks
        for a, a_ended in self.edge(left, 1):
            for b, b_ended in rights:
                across = ranks.get(a + b)
                if across is not None and across < a_ended and across <= b_ended:
                    return False
        return True

    def _guess(self, last: int, begun: bytes) -> int:
        number = self.guesses.setdefault((last, begun), len(self.open))
        if number == len(self.open):
            self.open.append((last, begun))
        return number

    def _grow(self, guess: int, byte: int) -> tuple[int | None, int | None]:
        """What a byte makes of one guess: a finished token, the beginning of a longer one, or both."""
        last, begun = self.open[guess]
        token = begun + bytes((byte,))
        rank = self.ranks.get(token)
        found = self.grown[guess << 8 | byte] = (
            rank if rank is not None and self.fits(last, rank) else None,
            self._guess(last, token) if token in self.begins else None)
        return found

    def _move(self, at: int, byte: int) -> tuple[int, int]:
        """Read a byte in a state: the number of the next state and the token that ends here."""
        grown, ending, longer = self.grown, START, []
        for guess in self.states[at]:
            rank, begun = grown.get(guess << 8 | byte) or self._grow(guess, byte)
            if rank is not None:
                ending = rank
            if begun is not None:
                longer.append(begun)
        longer.append(self._guess(ending, b""))
        return self._number(tuple(longer)), ending

    def _ending(self, at: int, byte: int) -> int:
        """The token that ends with the last byte of the input. Most new words differ from known ones
        only there, and no state is needed after it."""
        for guess in self.states[at]:
            last, begun = self.open[guess]
            rank = self.ranks.get(begun + bytes((byte,)))
            if rank is not None and self.fits(last, rank):
                return rank
        return START

    def _number(self, state: State) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _restart(self, at: int) -> int:
        """Forget everything but one state, and give its new number."""
        guesses = [self.open[guess] for guess in self.states[at]]
        self.forget()
        return self._number(tuple([self._guess(*guess) for guess in guesses]))

    def _path(self, endings: list[int], end: int) -> list[int]:
        """The tokens of the input up to ``end``, from the token that ends at each byte."""
        path = []
        while end > 0:
            path.append(endings[end - 1])
            end -= len(self.tokens[path[-1]])
        return path[::-1]

    def _settle(self, at: int, endings: list[int]) -> tuple[list[int], list[int]]:
        """The tokens that all open guesses share, and the endings after them."""
        paths = [self._path(endings, len(endings) - len(self.open[guess][1])) for guess in self.states[at]]
        shared = [tokens[0] for tokens in itertools.takewhile(lambda tokens: len(set(tokens)) == 1, zip(*paths, strict=False))]
        return shared, endings[sum([len(self.tokens[rank]) for rank in shared]):]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece of text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        out: list[int] = []
        endings: list[int] = []
        at, moves = 0, self.moves
        before_last = piece[:-1]
        for start in range(0, len(before_last), SETTLE_EVERY):
            if start:
                settled, endings = self._settle(at, endings)
                out += settled
            for byte in before_last[start:start + SETTLE_EVERY]:
                move = moves.get(at << 8 | byte)
                if move is None:
                    if len(moves) >= MAX_MOVES or len(self.open) >= MAX_MOVES:
                        at = self._restart(at)
                        moves = self.moves
                    move = moves[at << 8 | byte] = self._move(at, byte)
                at, ending = move
                endings.append(ending)
        for byte in piece[-1:]:
            move = moves.get(at << 8 | byte)
            endings.append(self._ending(at, byte) if move is None else move[1])
        return (*out, *self._path(endings, len(endings)))

    def encode_text(self, text: str, split: regex.Pattern | Splitter) -> np.ndarray:
        """The tokens of a text whose pieces are the matches of ``split``."""
        return self.encode_texts([text], split)[0]

    def encode_texts(self, texts: Iterable[str], split: regex.Pattern | Splitter) -> list[np.ndarray]:
        """The tokens of each text."""
        found, block, size = [], [], 0
        for text in texts:
            block.append(split.findall(text))
            size += len(text)
            if size >= BLOCK:
                found += self._encode_block(block)
                block, size = [], 0
        return found + self._encode_block(block)

    def _encode_block(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The tokens of texts given as pieces. Those of short pieces are kept."""
        words, pieces = self.words, set().union(*texts)
        new = pieces.difference(words)
        if len(words) + len(new) > MAX_WORDS:
            words.clear()
            self.forget()
            new = pieces
        short = [piece for piece in new if 0 < len(piece) <= LONG]
        others = [piece for piece in new if not 0 < len(piece) <= LONG]
        if short:
            words.update(zip(short, self.side_by_side.encode([piece.encode() for piece in short]), strict=True))
        for piece in others:
            words[piece] = array.array("i", self.encode(piece.encode())).tobytes()
        ids = [np.frombuffer(b"".join(map(words.__getitem__, text)), np.int32) for text in texts]
        for piece in others:
            del words[piece]
        return ids


class Splitter:
    """Finds the matches of a split pattern.

    The standard library's matcher is much faster than ``regex`` but knows no Unicode properties.
    It serves the usual pattern, with the characters up to U+FFFF that have each property spelled
    out; texts with characters beyond them, and other patterns, are left to ``regex``.
    """

    def __init__(self, pattern: str):
        self.any = regex.compile(pattern)
        self.basic = self._spell_out() if pattern == SPLIT_PATTERN else None
        self.beyond = re.compile("[\U00010000-\U0010ffff]")

    @staticmethod
    @functools.cache
    def _spell_out() -> re.Pattern:
        characters = "".join(map(chr, range(0x10000)))
        letters, numbers, spaces = (
            "".join([f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{kind}+", characters)])
            for kind in (r"\p{L}", r"\p{N}", r"\s"))
        spelled = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
        for kind, members in ((r"\p{L}", f"[{letters}]"), (r"\p{N}", f"[{numbers}]"), (r"\s", f"[{spaces}]"), (r"\S", f"[^{spaces}]")):
            spelled = spelled.replace(kind, members)
        return re.compile(spelled)

    def findall(self, text: str) -> list[str]:
        if self.basic is None or self.beyond.search(text):
            return self.any.findall(text)
        return self.basic.findall(text)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def load_transducer(rank_file: str) -> Transducer:
    """The transducer of a rank file, once per Python process."""
    return Transducer(read_ranks(rank_file))


@functools.lru_cache(maxsize=2)
def load_tokens(rank_file: str) -> dict[int, bytes]:
    """The bytes of each token of a rank file, once per Python process."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decode_stream(tokens: dict[int, bytes], blocks: Iterable[Iterable[int]]) -> Iterator[str]:
    """Decode ids that arrive in blocks; each block yields the characters complete by then.

    Bytes that are not UTF-8 become the replacement character.
    """
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield characters.decode(b"".join(map(tokens.__getitem__, block)))
    yield characters.decode(b"", final=True)


def _few_rows(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        for at in range(0, len(column), ROWS):
            yield column.slice(at, ROWS)


def encode_texts(
    docs: DataFrame, rank_file: str, text_column: str = "text", ids_column: str = "token_ids", pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of each text as an array.

    ``rank_file`` is a byte-level vocabulary in rank format, readable on every executor;
    ``pattern`` splits a text into the pieces that are encoded separately. Special tokens
    in a text are ordinary text. A null or empty text has no ids, repeated rows are
    encoded once each, and an existing ``ids_column`` is replaced.
    """
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer, split = load_transducer(rank_file), Splitter(pattern)
        for texts in _few_rows(columns):
            gc.disable()  # it would visit every kept state again and again, and none of them is garbage
            try:
                parts = transducer.encode_texts((text.as_py() or "" for text in texts), split)
            finally:
                gc.enable()
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *parts]))

    encoder = F.arrow_udf(encode, "array<int>")
    return docs.withColumn(ids_column, encoder(F.col(text_column)))


def decode_texts(encoded: DataFrame, rank_file: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for.

    A null or empty array is an empty text, and an existing ``text_column`` is replaced.
    An id outside the vocabulary is an error.
    """
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = load_tokens(rank_file)
        for arrays in _few_rows(columns):
            texts = []
            for ids in arrays:
                known = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                blocks = (known[at:at + DECODED_TOKENS].tolist() for at in range(0, len(known), DECODED_TOKENS))
                texts.append("".join(decode_stream(tokens, blocks)))
            yield pa.array(texts, pa.string())

    decoder = F.arrow_udf(decode, "string")
    return encoded.withColumn(text_column, decoder(F.col(ids_column)))
