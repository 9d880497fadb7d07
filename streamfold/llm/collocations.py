"""Phrases whose words keep company more often than chance, for every language.

Phrases are counted in suffix trees of the word sequence that are cut off at the longest
phrase.  No tree of all texts is ever built: the words that phrases start with are dealt
into groups by a memory budget, and one task builds the subtrees of one group from the
suffixes that start with its words.  Words too frequent for a group are prefixes that are
extended: their longer prefixes are dealt out one by one.  A phrase's count is the total
of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.components import stored

LONGEST = 3
LEAST_COUNT = 10
LEAST_SHARE = 50
MOST_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
GROUP_WORDS = 4 << 20
CHUNK_WORDS = 2 << 20
MOST_HEAVY_WORDS = 1_000_000
BLOCK_BYTES = 4 << 20
RANK_PARTS = 64
SCALE = 1_000_000

# A-Z to lower case, piece ends to line feeds, tabs to spaces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
NOTHING, END = 0, 1


class WordNumbers(dict):
    """Numbers words as they appear; 0 is no word and 1 the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b"": NOTHING, b"\n": END})

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value

    def of(self, text: bytes) -> Iterator[np.ndarray]:
        """The text's word numbers, in parts."""
        text, start = text.translate(PLAIN), 0
        while start < len(text):
            cut = text.find(b" ", start + BLOCK_BYTES) + 1 or len(text)
            words = text[start:cut].replace(b"\n", b" \n ").split(b" ")
            part = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            yield part[part != NOTHING]
            start = cut


def word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """``language, numbers, words``: texts of one language, each followed by an end.

    A chunk has about ``CHUNK_WORDS`` words, or more if one text does.
    """
    numbers, parts, held = {}, {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            own = numbers.setdefault(lang, WordNumbers())
            found = [*own.of(text.as_buffer().to_pybytes()), np.array([END])]
            parts.setdefault(lang, []).extend(found)
            held += sum(map(len, found))
            if held >= CHUNK_WORDS:
                yield from ((x, np.concatenate(parts[x]), [*numbers[x]]) for x in parts)
                numbers, parts, held = {}, {}, 0
    yield from ((x, np.concatenate(parts[x]), [*numbers[x]]) for x in parts)


def tally(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``columns`` in order, each with the sum of its ``n``."""
    if not len(n):
        return columns, n
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        key = np.unique(key, return_inverse=True)[1] * (int(column.max()) + 1) + column
    _, first, at = np.unique(key, return_index=True, return_inverse=True)
    return [c[first] for c in columns], np.bincount(at, weights=n).astype(np.int64)


def suffixes(numbers: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct suffixes of two words at least, cut off after ``longest``; 1 fills them up."""
    padded = np.concatenate([numbers, np.full(longest, END)])
    columns = [numbers]
    for k in range(1, longest):
        columns.append(np.where(columns[-1] == END, END, padded[k:k + len(numbers)]))
    long_enough = columns[1] != END
    return tally([c[long_enough] for c in columns], np.ones(long_enough.sum(), np.int64))


class Subtrees:
    """Suffixes with common prefixes from many chunks."""

    def __init__(self, longest: int) -> None:
        self.numbers, self.columns, self.n = WordNumbers(), [[] for _ in range(longest)], []

    def add(self, words: bytes, leaves: np.ndarray) -> None:
        own = np.array([NOTHING, END, *map(self.numbers.__getitem__, words.split(b" "))])
        for column, values in zip(self.columns, leaves[:-1]):
            column.append(own[values])
        self.n.append(leaves[-1])
        if sum(map(len, self.n)) > 2 * max(GROUP_WORDS, len(self.n[0])):
            columns, n = self.leaves()
            self.columns, self.n = [[c] for c in columns], [n]

    def leaves(self) -> tuple[list[np.ndarray], np.ndarray]:
        return tally([np.concatenate(c) for c in self.columns], np.concatenate(self.n))

    def phrases(self, lengths: range, least: int) -> Iterator[tuple[str, int]]:
        """Phrases of these lengths that occur ``least`` times or more: the totals of their leaves."""
        words, (columns, n) = [*self.numbers], self.leaves()
        for length in lengths:
            whole = columns[length - 1] != END
            nodes, total = tally([c[whole] for c in columns[:length]], n[whole])
            often = total >= least
            for row, count in zip(np.stack(nodes, 1)[often].tolist(), total[often].tolist()):
                yield b" ".join([words[w] for w in row]).decode(), count


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, n``: the occurrences of every single word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in word_chunks(batches):
            n = np.bincount(numbers, minlength=len(words))[END + 1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(words[END + 1:], pa.binary()).cast(pa.string()),
                 pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, words: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, n`` of every phrase of 2 to ``longest`` words that occurs ``least`` times or more.

    ``words`` has the single words' counts.  A word is heavy, and its prefixes extended, if it
    has an eighth of a group's budget and a millionth of all occurrences; so there are never
    more than ``MOST_HEAVY_WORDS`` of them to send to the tasks.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = 1 + total // GROUP_WORDS
    heavy = words.where(F.col("n") >= max(GROUP_WORDS // 8, total // MOST_HEAVY_WORDS)).select("lang", "phrase").collect()
    shared = texts.sparkSession.sparkContext.broadcast({(r["lang"], r["phrase"].encode()) for r in heavy})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in word_chunks(batches):
            columns, n = suffixes(numbers, longest)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            extended = np.array([(lang, w) in shared.value for w in words])[columns[0]]
            salt = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
            light = [c[~extended] for c in columns]
            found = list(_by_group(0, light, n[~extended], hashes[light[0]] ^ salt, words, groups))
            prefix, prefix_n = [c[extended] for c in columns], n[extended]
            place = hashes[prefix[0]] ^ salt
            for depth in range(2, longest + 1):
                whole = prefix[depth - 1] != END
                prefix, prefix_n, place = [c[whole] for c in prefix], prefix_n[whole], place[whole]
                place = (place ^ (place >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[prefix[depth - 1]]
                ends = [np.full(len(place), END)] * (longest - depth)
                found += _by_group(depth, [*prefix[:depth], *ends], prefix_n, place, words, groups)
            for group, depth, used, leaves in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group], pa.int32()), pa.array([depth], pa.int32()), pa.array([lang], pa.string()),
                     pa.array([used], pa.binary()), pa.array([leaves], pa.binary())], ["group", "depth", "lang", "words", "leaves"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, trees = None, None
        for batch in batches:
            for depth, lang, words, leaves in zip(*(batch.column(c).to_pylist() for c in ("depth", "lang", "words", "leaves"))):
                if own != (depth, lang):
                    yield from _phrase_rows(own, trees, longest, least)
                    own, trees = (depth, lang), Subtrees(longest)
                trees.add(words, np.frombuffer(pa.decompress(leaves[8:], int.from_bytes(leaves[:8]), "zstd"),
                                               np.int32).reshape(longest + 1, -1))
        yield from _phrase_rows(own, trees, longest, least)

    return texts.mapInArrow(deal, "group int, depth int, lang string, words binary, leaves binary") \
        .repartitionById(groups, "group").sortWithinPartitions("depth", "lang") \
        .mapInArrow(read, "lang string, phrase string, n long")


def _by_group(depth: int, columns: list[np.ndarray], n: np.ndarray, place: np.ndarray, words: list[bytes],
              groups: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """``group, depth, words, leaves``: one packed part of the suffixes for each group."""
    group = (place ^ (place >> np.uint64(32))) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        own, n_own = tally([c[rows] for c in columns], n[rows])
        used, at = np.unique(np.concatenate([[NOTHING, END], *own]), return_inverse=True)
        leaves = np.concatenate([at[2:], n_own]).astype(np.int32).tobytes()
        yield int(group[rows[0]]), depth, b" ".join([words[w] for w in used[2:]]), \
            len(leaves).to_bytes(8) + pa.compress(leaves, "zstd", asbytes=True)


def _phrase_rows(own: tuple[int, str] | None, trees: Subtrees | None, longest: int, least: int) -> Iterator[pa.RecordBatch]:
    if own is None:
        return
    depth, lang = own
    found = [*trees.phrases(range(depth, depth + 1) if depth else range(2, longest + 1), least)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(found), pa.string()), pa.array([p for p, _ in found], pa.string()),
         pa.array([n for _, n in found], pa.int64())], ["lang", "phrase", "n"])


def mine_collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                      share: int = LEAST_SHARE, most: int = MOST_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` best phrases.

    Words are runs without space or tab, with A-Z in lower case; phrases lie within the pieces
    between ``.,;:!?`` and line ends.  ``a`` counts the phrase, ``l`` and ``r`` its two parts at
    the cut with the lowest score ``floor(1000000 * a * a / (l * r))``, and ``n`` the language's
    words.  A phrase is left out if a longer frequent one around it occurs at least ``share``
    percent as often.  Needs ``text`` and ``lang``; texts without a language form the language
    ``und``, null and empty texts have no words, repeated rows count each time, and an empty
    table gives no rows.
    """
    texts = documents.where("text is not null").select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    words = stored(word_counts(texts), "word_counts")
    phrases = stored(phrase_counts(texts, words, longest, least), "phrase_counts")
    known = words.where(F.col("n") >= least).unionAll(phrases)

    split = phrases.withColumn("w", F.split("phrase", " "))
    part = (lambda first, length: F.array_join(F.slice("w", first, length), " "))
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    count_of = (lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)))
    exact = (lambda name: F.col(name).cast("decimal(19,0)"))
    score = (F.lit(SCALE).cast("decimal(7,0)") * (exact("a") * exact("a"))).alias("above"), (exact("l") * exact("r")).alias("below")
    scored = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]) \
        .select("*", *score).withColumn("score", F.expr("above div below")) \
        .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = split.where(F.size("w") > 2) \
        .select("lang", "n", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("length")) \
        .select("lang", "n", "w", "length", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("first")) \
        .select("lang", "n", part(F.col("first"), F.col("length")).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left") \
        .where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part")) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
