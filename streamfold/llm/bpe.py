"""Byte-pair encoding and decoding as streaming transducers.

Encoding reads a text once and emits a token as soon as no later character can
change it.  How far ahead that takes is a property of the merge list alone
(``sufficient_lookahead``), so state stays constant however long a text or a
word is.  Decoding is a small state machine from ids to text.

Results equal those of the ``tokenizers`` library for files of this kind: NFC,
white space collapsed, lower case, a split pattern, byte-level characters and a
suffix that marks the end of a word.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.columns import unused_name

NO_RANK = 1 << 60
OUTPUT_BYTES = 4 << 20
DECODE_BYTES = 1 << 18
BLOCK_CHARS = 1 << 16
BATCH_CHARS = 1 << 20
# Longer pieces seldom repeat, so their ids are not remembered.
LONG_PIECE = 256
# No id reaches this value, so it can part the ids of texts encoded together.
MARK = b"\xff\xff\xff\xff"
CACHE_SIZE = 250_000
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = re.compile(f"[{SPACES}]")
# str.split() also splits at these control characters, which are text to a tokenizer.
KEPT_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
ASTRAL = re.compile("[\U00010000-\U0010ffff]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def category_ranges(kind: str, size: int) -> str:
    """A character class, without brackets, of the first ``size`` characters' major category."""
    codes = [c for c in range(size) if unicodedata.category(chr(c))[0] == kind]
    starts = [c for c, before in zip(codes, [-1, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -1]) if c != after - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


def piece_pattern(pattern: str, size: int) -> re.Pattern:
    """The file's split pattern for ``re``, its categories written out for ``size`` characters.

    A line end is a piece too: it parts texts that are split together.
    """
    pattern = rf"\n|{pattern}"
    for name, members in (("\\p{L}", category_ranges("L", size)), ("\\p{N}", category_ranges("N", size)),
                          ("\\s", SPACES)):
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Consecutive slices of about ``size`` characters, cut at white space only.

    A run without white space stays whole, however long it is.
    """
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + size) if start + size < len(text) else None
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def split_chunks(text: str) -> list[str]:
    """The runs between white space, in order."""
    if any(c in text for c in KEPT_CONTROLS):
        return [c for c in SPACE.split(text) if c]
    return text.split()


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str) -> int:
    """Symbols after a token boundary that settle it, whatever follows them.

    Say that two texts share their first n symbols.  Their merges can differ
    left of n only through a chain: a merge differs because the right edge of its
    right part was crossed by an earlier merge in one text alone.  Each link
    moves the difference left, by less than that right part's length, to a merge
    of later rank whose right part contains the previous merge's left part.  The
    longest such chain, found in one pass over the merges by rank, is the bound.
    """
    end = "\0"
    symbols = (lambda t: t[:-len(suffix)] + end if suffix and t.endswith(suffix) else t)
    by_left: dict[str, int] = {}
    most = 1
    for left, right in merges:
        left, right = symbols(left), symbols(right)
        last = right.endswith(end)
        n = len(right) - last
        reach = n
        for i in range(n):
            for j in range(i + 1, n + 1):
                inner = right[i:j] + end if last and j == n else right[i:j]
                reach = max(reach, j + by_left.get(inner, 0)) if inner in by_left else reach
        by_left[left] = max(reach, by_left.get(left, 0))
        most = max(most, reach)
    return most


class Vocabulary:
    """Merges, ids and rules read from a tokenizer file's JSON text."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model, rules = spec["model"], spec.get("pre_tokenizer") or {}
        split = next((p for p in rules.get("pretokenizers", []) if p["type"] == "Split"), None)
        steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        if model["type"] != "BPE" or split is None or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing byte-level BPE file with a split pattern")
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        # Without the astral planes a character class is one table lookup, and much faster.
        self.plain_pieces = piece_pattern(split["pattern"]["Regex"], 0x10000)
        self.all_pieces = piece_pattern(split["pattern"]["Regex"], 0x110000)
        self.characters = byte_characters()
        self.tokens = [""] * (1 + max(chain(self.ids.values(), self.special.values())))
        for token, i in chain(self.ids.items(), self.special.items()):
            self.tokens[i] = token
        self._lookahead: int | None = None

    def pieces(self, text: str) -> list[str]:
        """The normalised pieces of a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Lower case is taken character by character: no special final sigma.
        text = text.lower() if "Σ" not in text else "".join([c.lower() for c in text])
        return (self.all_pieces if ASTRAL.search(text) else self.plain_pieces).findall(text)

    @property
    def lookahead(self) -> int:
        if self._lookahead is None:
            self._lookahead = sufficient_lookahead(self.ranks, self.suffix)
        return self._lookahead

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to ``parts``, lowest rank first and from the left."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
        return parts


class PieceEncoder:
    """Transducer for one piece: takes symbols, gives tokens once they are stable."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.block = 2 * vocabulary.lookahead + 256
        self.held: list[str] = []

    def feed(self, symbols: Iterable[str]) -> Iterator[str]:
        symbols = iter(symbols)
        while taken := list(islice(symbols, max(1, self.block + 1 - len(self.held)))):
            self.held += taken
            if len(self.held) > self.block:
                yield from self._settled()

    def finish(self) -> list[str]:
        """The rest, once the piece has ended."""
        if self.held:
            self.held[-1] += self.vocabulary.suffix
        rest, self.held = self.vocabulary.merge(self.held), []
        return rest

    def _settled(self) -> Iterator[str]:
        # The newest symbol stays out, as it takes the suffix if it is the last.
        known = self.held[:-1]
        limit = len(known) - self.vocabulary.lookahead
        end = 0
        for token in self.vocabulary.merge(known[:]):
            if end + len(token) >= limit:
                break
            end += len(token)
            yield token
        self.held = self.held[end:]


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    No token crosses white space, so a text's ids are those of its chunks put
    together, and most chunks repeat.  Pieces not seen before go through the transducer,
    or through ``merge_new`` if given, which takes a list of them and must give the same
    ids.  Both caches start anew when full, which bounds a worker's memory.
    """

    def __init__(self, vocabulary: Vocabulary, merge_new: Callable[[list[str]], list[bytes]] | None = None,
                 cache_size: int = CACHE_SIZE):
        self.vocabulary, self.cache_size = vocabulary, cache_size
        self.merge_new = merge_new or (lambda pieces: list(map(self._transduced, pieces)))
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            out.append([])
            for block in text_blocks(text or ""):
                waiting.append((i, split_chunks(block)))
                size += len(block)
                if size > BATCH_CHARS:
                    self._flush(waiting, out)
                    waiting, size = [], 0
        self._flush(waiting, out)
        return [b"".join(parts) for parts in out]

    def _flush(self, waiting: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        distinct = set().union(*(chunks for _, chunks in waiting))
        new = distinct.difference(self.chunks)
        if len(self.chunks) + len(new) > self.cache_size:
            self.chunks, new = {}, distinct
        odd = {c for c in new if len(c) > LONG_PIECE or any(map(c.__contains__, self.vocabulary.special))}
        if new:
            self._learn(list(new - odd))
        ids = self.chunks | {c: self._one(c) for c in odd} if odd else self.chunks
        for i, chunks in waiting:
            out[i].append(b"".join(map(ids.__getitem__, chunks)))

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks together: line ends part them, as ``MARK`` parts their ids."""
        pieces = self.vocabulary.pieces("\n".join(chunks))
        ids = self._piece_ids(set(pieces))
        ids["\n"] = MARK
        self.chunks.update(zip(chunks, b"".join(map(ids.__getitem__, pieces)).split(MARK)))

    def _one(self, chunk: str) -> bytes:
        """Ids of a very long chunk, or of one with special tokens, which stand for themselves."""
        v, out, start = self.vocabulary, [], 0
        for m in chain(v.special_pattern.finditer(chunk), [None]):
            pieces = v.pieces(chunk[start:m.start() if m else len(chunk)])
            ids = self._piece_ids({p for p in pieces if len(p) <= LONG_PIECE})
            out += [ids[p] if len(p) <= LONG_PIECE else self._transduced(p) for p in pieces]
            if m:
                out.append(v.special[m[0]].to_bytes(4, "little"))
                start = m.end()
        return b"".join(out)

    def _piece_ids(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids by piece, for these pieces at least."""
        new = pieces.difference(self.pieces)
        if len(self.pieces) + len(new) > self.cache_size:
            self.pieces, new = {}, pieces
        new = [p for p in new if p != "\n"]
        self.pieces.update(zip(new, self.merge_new(new)) if new else ())
        return self.pieces

    def _transduced(self, piece: str) -> bytes:
        v, encoder = self.vocabulary, PieceEncoder(self.vocabulary)
        tokens = list(encoder.feed(v.characters[b] for c in piece for b in c.encode()))
        return b"".join([v.ids[t].to_bytes(4, "little") for t in chain(tokens, encoder.finish())])


class TokenJoiner:
    """State machine that writes tokens out with single spaces between them.

    This is how the library decodes with a file that names no decoder.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.token = vocabulary.tokens.__getitem__
        self.begun = False

    def feed(self, ids: bytes) -> str:
        text = " ".join(map(self.token, np.frombuffer(ids, "<u4").tolist()))
        if not ids:
            return ""
        text, self.begun = (" " + text if self.begun else text), True
        return text

    def finish(self) -> str:
        return ""


class TextDecoder:
    """State machine that turns ids back into readable text.

    Bytes of a character may be spread over tokens, so they are held until the
    character is whole; a word's end gives one space before the next token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.byte_of = {c: b for b, c in enumerate(vocabulary.characters)}
        self.special = set(vocabulary.special.values())
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.gap = False

    def feed(self, ids: bytes) -> str:
        out = []
        for i in np.frombuffer(ids, "<u4").tolist():
            token, suffix = self.vocabulary.tokens[i], self.vocabulary.suffix
            ends = i in self.special or bool(suffix) and token.endswith(suffix)
            if self.gap:
                out.append(" ")
            if i in self.special:
                out += [self.utf8.decode(b"", True), token]
            else:
                body = token[:-len(suffix)] if ends else token
                out.append(self.utf8.decode(bytes(map(self.byte_of.__getitem__, body)), ends))
            self.gap = ends
        return "".join(out)

    def finish(self) -> str:
        return self.utf8.decode(b"", True)


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> TextEncoder:
    return TextEncoder(Vocabulary(file_text))


def _by_size(values: pa.Array, size: int = OUTPUT_BYTES) -> Iterator[list]:
    """The column's values in lists that hold little more than ``size`` characters or bytes."""
    part, held = [], 0
    for value in values:
        part.append(value.as_py())
        held += len(part[-1] or "")
        if held > size:
            yield part
            part, held = [], 0
    if part:
        yield part


def tokenizer_text(tokenizer_file: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default word_bpe_49k.json in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``ids_col``: each whole text's ids as little-endian unsigned 32-bit integers.

    With ``decoded_col``, also add the text that these ids decode to, in the same pass.
    A null or empty text has no ids (empty bytes).  Other columns, repeated rows
    included, pass through; columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_file))
    names = ["ids", "decoded"][:2 if decoded_col else 1]

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for part in (part for texts in batches for part in _by_size(texts)):
            ids = encoder.encode_all(part)
            columns = [pa.array(ids, pa.binary())]
            if decoded_col:
                columns.append(pa.array((decoded(encoder.vocabulary, x) for x in ids), pa.string()))
            yield pa.StructArray.from_arrays(columns, names)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "ids binary, decoded string" if decoded_col else "ids binary"
    both = F.arrow_udf(encode, kind).asNondeterministic()(F.col(text_col).cast("string"))
    held = unused_name(df, "encoded")
    new = {ids_col: F.col(held)["ids"]} | ({decoded_col: F.col(held)["decoded"]} if decoded_col else {})
    return df.withColumn(held, both).withColumns(new).drop(held)


def decoded(vocabulary: Vocabulary, ids: bytes | None, readable: bool = False) -> str:
    """The text of ids; null counts as none."""
    machine = (TextDecoder if readable else TokenJoiner)(vocabulary)
    ids = ids or b""
    parts = [machine.feed(ids[i:i + DECODE_BYTES]) for i in range(0, len(ids), DECODE_BYTES)]
    return "".join([*parts, machine.finish()])


def decode_ids(df: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded",
               tokenizer_file: str | None = None, readable: bool = False) -> DataFrame:
    """Add ``text_col``: the text that each row's ids stand for.

    By default the text is what the ``tokenizers`` library's ``decode`` returns
    with special tokens kept; ``readable`` joins tokens into words instead.  Null
    ids count as none and give an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _encoder(shared.value).vocabulary
        for part in (part for rows in batches for part in _by_size(rows)):
            yield pa.array((decoded(vocabulary, ids, readable) for ids in part), pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(text_col, F.arrow_udf(decode, "string").asNondeterministic()(F.col(ids_col)))


def run_encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(documents)


def token_digests(documents: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document's round trip."""
    both = encode_texts(documents.select("doc_id", "text"), decoded_col="decoded")
    return both.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """``token_digests`` of the given documents, as the last stage of a pipeline."""
    return token_digests(documents)
