"""Scores texts with a hierarchical Pitman-Yor language model trained on the corpus itself.

Every word has a restaurant that seats the words after it. These restaurants share a parent,
which seats words whatever comes before them, and its parent spells words letter by letter.
Spelling has a restaurant for every context of up to three letters, and contexts with the same
last letters share a parent. Tables of one restaurant are the customers of its parent. Seating
is sampled by Gibbs sweeps, level after level, and probabilities are averages over the sweeps.
While the words after a word sit down, their share of all words stands for the parent's
probability. Words that no training text holds get their probability from the letters alone, so
an odd string is less likely than a plausible word.

How the work is dealt out: tasks cut the documents into blocks and number the words of each
block. The words, not the documents, then meet by hash in buckets, where they are counted and get
numbers that hold for the whole corpus. Pairs of words meet in the bucket of the first, so its
restaurant is seated in one place. Words so frequent that their restaurant could outgrow a bucket
have it spread over all buckets, by the second word. What pairs and words score returns to their
block, where each document is summed. Only what has a fixed number passes the driver: the letters'
restaurants, one total for each frequent word, and how many words of each bucket are how frequent.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import materialize

# Text that one block holds, but for a longer single text, and documents per bucket of words.
BLOCK_CHARS = 8_000_000
DOCUMENTS_PER_BUCKET = 5000
# Letters before a letter that choose its restaurant; of each letter five bits count.
ORDER = 3
LETTER_BITS = 5
SWEEPS, BURN_IN = 24, 8
# The restaurants of words that make up at least one in so many training tokens are spread over all buckets.
SPREAD_SHARE = 4096
# A word's share of all words is taken as a power of two, at least 0.5 to this power, while pairs are seated.
HALVINGS = 48
WORD_SWEEPS, WORD_BURN_IN = 6, 2
STRENGTH, LETTER_DISCOUNT = 1.0, 0.5
PSEUDO_COUNT = 0.1

END = b""  # the end of a text, as a word
STOP = 10  # the end of a word, as a letter


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _pack(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all numbers together, then the second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    turned = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(turned.T).view(kind).ravel()


def _pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(b"\n".join(words))


def _unpack_words(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(b"\n")


def spelling_cells(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(context and letter of every letter of the words and of each word's end, where each word
    begins). The last letter of the context is in its lowest bits."""
    letters = np.frombuffer(b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    begins = np.concatenate([[0], np.flatnonzero(letters == STOP)[:-1] + 1])
    place = np.arange(len(letters)) - np.repeat(begins, np.diff(np.append(begins, len(letters))))
    context = np.zeros(len(letters), np.int64)
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.full(min(back, len(letters)), STOP), letters[:-back]])
        context |= (np.where(place >= back, before, STOP) & ((1 << LETTER_BITS) - 1)) << (LETTER_BITS * (back - 1))
    return context << 8 | letters, begins


def seat(rng: np.random.Generator, customers: np.ndarray, parent: np.ndarray, pull: np.ndarray | float, discount: float) -> np.ndarray:
    """Tables that each dish's customers take when they all sit down anew, one after the other.

    The first opens a table; the next opens one with odds `pull * parent` against the customers
    seated, less `discount` for each table. Beyond the eighth, customers arrive in groups that
    keep the odds of the group's start."""
    tables = (customers > 0).astype(np.int64)
    odds = pull * parent
    seated, group = 1, 1
    waiting = np.flatnonzero(customers > seated)
    while len(waiting):
        new, held = odds[waiting], tables[waiting]
        arriving = np.minimum(customers[waiting] - seated, group)
        tables[waiting] += rng.binomial(arriving, new / (new + np.maximum(seated - discount * held, 1e-9)))
        seated += group
        group = max(1, seated // 8)
        waiting = waiting[customers[waiting] > seated]
    return tables


def discount_of(customers: np.ndarray) -> float:
    """The discount that fits how many dishes were ordered once and twice."""
    once, twice = (int((customers == k).sum()) for k in (1, 2))
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def seat_words(
    rng: np.random.Generator, customers: np.ndarray, parent: np.ndarray, room: np.ndarray, parts: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """(the discount for each table, divided by the number of counted sweeps; the tables of each dish,
    summed over these sweeps; its tables after the last one)

    `room` is the restaurant of each dish. Of a restaurant in `parts` parts only one is here."""
    discount = discount_of(customers)
    tables, total = customers > 0, np.zeros(len(customers), np.int64)
    for sweep in range(WORD_SWEEPS):
        pull = STRENGTH + discount * parts * np.bincount(room, tables, len(parts))
        tables = seat(rng, customers, parent, pull[room], discount)
        if sweep >= WORD_BURN_IN:
            total += tables
    return discount / (WORD_SWEEPS - WORD_BURN_IN), total, tables


class Spelling:
    """Probabilities of letters in their contexts, averaged over Gibbs sweeps."""

    def __init__(self, cells: np.ndarray, customers: np.ndarray, seed: int = 11):
        """`cells` and `customers`: the letters spelled, by context and letter."""
        rng = np.random.default_rng(seed)
        levels = range(ORDER, -1, -1)
        size = {k: 1 << (LETTER_BITS * k + 8) for k in levels}
        tables = {}
        total = None
        for sweep in range(SWEEPS):
            # Upwards: the tables of a level are the customers of the one above it.
            now, at = customers, cells
            seats = {}
            for k in levels:
                dishes, where = np.unique(at & (size[k] - 1) if k == ORDER else self._parent(at, k), return_inverse=True)
                guests = np.bincount(where, now, len(dishes)).astype(np.int64)
                held = tables.get(k)
                if held is None or len(held) != len(dishes):
                    held = np.minimum(guests, 1)
                held = np.minimum(held, guests)
                seats[k] = (dishes, guests, held)
                now, at = held, dishes
            # Downwards: predictive probabilities and new seats.
            above = np.full(256, 1 / 256)
            kept = []
            for k in reversed(levels):
                dishes, guests, held = seats[k]
                rooms = size[k] >> 8
                room = dishes >> 8
                there = np.bincount(room, guests, rooms)
                parent = above[dishes if k == 0 else self._parent(dishes, k - 1)]
                pull = STRENGTH + LETTER_DISCOUNT * np.bincount(room, held, rooms)
                tables[k] = held = seat(rng, guests, parent, pull[room], LETTER_DISCOUNT)
                pull = STRENGTH + LETTER_DISCOUNT * np.bincount(room, held, rooms)
                share = (pull / (STRENGTH + there)).astype(np.float32)
                inherited = above.reshape(1, 256) if k == 0 else above.reshape(-1, 256)[np.arange(rooms) & ((rooms >> LETTER_BITS) - 1)]
                level = (share[:, None] * inherited).astype(np.float32).reshape(-1)
                level[dishes] += ((guests - LETTER_DISCOUNT * held) / (STRENGTH + there[room])).astype(np.float32)
                above = level
                kept = level
            if sweep >= BURN_IN:
                total = kept.copy() if total is None else total + kept
        self.log10 = np.log10(total / (SWEEPS - BURN_IN)).astype(np.float32)

    @staticmethod
    def _parent(cells: np.ndarray, level: int) -> np.ndarray:
        """The cells with their contexts cut to the last `level` letters."""
        return (cells >> 8 & ((1 << (LETTER_BITS * level)) - 1)) << 8 | cells & 255

    def words(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability to spell each word."""
        cells, begins = spelling_cells(words)
        return np.add.reduceat(self.log10[cells].astype(np.float64), begins)


BLOCKS = "block string, keys array<bigint>, held_out array<boolean>, lengths array<int>, tokens binary, words binary"


def _cut_blocks(documents: DataFrame) -> DataFrame:
    """A row per block: its documents' keys, whether they are held out, how many tokens they have,
    the tokens of all as numbers, and the words that the numbers stand for."""
    schema = pa.schema([("block", pa.string()), ("keys", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("lengths", pa.list_(pa.int32())), ("tokens", pa.binary()), ("words", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, serial, chars, number, rows = TaskContext.get().partitionId(), 0, 0, {}, []

        def block() -> pa.RecordBatch:
            keys, held, texts = zip(*rows)
            cells = (f"{part}-{serial}", keys, held, [len(t) for t in texts], _pack(np.concatenate(texts)), _pack_words(list(number)))
            return pa.record_batch([pa.array([c], f.type) for c, f in zip(cells, schema)], schema=schema)

        for batch in batches:
            for key, held, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = tokens_of(text.as_py())
                for w in words:
                    if w not in number:
                        number[w] = len(number)
                rows.append((key, held, np.fromiter(map(number.__getitem__, words), np.int32, len(words))))
                chars += len(words) + sum(map(len, words))
                if chars >= BLOCK_CHARS:
                    yield block()
                    serial, chars, number, rows = serial + 1, 0, {}, []
        if rows:
            yield block()

    return documents.mapInArrow(cut, BLOCKS)


def _learned(held_out: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which tokens of a block belong to training texts."""
    return np.repeat([not h for h in held_out], lengths)


def _deal_words(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """The words of each block by bucket, with their counts in training texts."""
    for batch in batches:
        for block, held, lengths, tokens, words in zip(*(batch[c] for c in ("block", "held_out", "lengths", "tokens", "words"))):
            words = _unpack_words(words)
            counts = np.bincount(_unpack(tokens, "i4")[_learned(held, lengths)], minlength=len(words))
            bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
            yield pd.DataFrame(
                [(block, b, _pack_rising(ids), _pack_words([words[i] for i in ids]), _pack(counts[ids])) for b, ids in _split(bucket)],
                columns=["block", "bucket", "ids", "words", "counts"],
            )


def _split(bucket: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The buckets in ascending order, each with the places that hold it."""
    order = np.argsort(bucket, kind="stable")
    held, begins = np.unique(bucket[order], return_index=True)
    return list(zip(held.tolist(), np.split(order, begins[1:])))


def _pack_rising(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=0).astype(np.int64))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "i8"))


COUNTED = (
    "bucket int, block string, ids binary, places binary, counts binary, words binary, n bigint, types bigint"
)


def _count_words(rows: pd.DataFrame) -> pd.DataFrame:
    """A row without a block: the training words of one bucket, the most frequent first, with their
    counts. A row per block: the places of its words among them (-1: none), their counts, and the
    words that have no place."""
    totals: dict[bytes, int] = {}
    dealt = [_unpack_words(words) for words in rows["words"]]
    for words, counts in zip(dealt, rows["counts"]):
        for w, n in zip(words, _unpack(counts, "i8").tolist()):
            if n:
                totals[w] = totals.get(w, 0) + n
    found = sorted(totals, key=lambda w: (-totals[w], w))
    place = {w: i for i, w in enumerate(found)}
    counts = np.array([totals[w] for w in found], np.int64)
    bucket = rows["bucket"].iloc[0]
    told = [(bucket, None, None, None, _pack(counts), _pack_words(found) if found else None, int(counts.sum()), len(found))]
    for block, ids, words in zip(rows["block"], rows["ids"], dealt):
        places = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
        new = [words[i] for i in np.flatnonzero(places < 0)]
        told.append((bucket, block, ids, _pack(places), _pack(np.append(counts, 0)[places]), _pack_words(new) if new else None, 0, 0))
    return pd.DataFrame(told, columns=["bucket", "block", "ids", "places", "counts", "words", "n", "types"])


def _in_block(told: pd.DataFrame, values: list[np.ndarray]) -> np.ndarray:
    """Values of a block's words, given by bucket, in the block's order."""
    values = np.concatenate(values)
    ordered = np.empty_like(values)
    ordered[np.concatenate([_unpack_rising(x) for x in told["ids"]])] = values
    return ordered


class Pairs:
    """The distinct pairs of a block: a word that training texts hold, and the word after it.

    Words have numbers that hold for the whole corpus, 0 for all that no training text holds.
    Pairs are dealt to buckets by the first word or, if that is one of the `frequent`, by the second."""

    def __init__(self, buckets: int, span: int, frequent: np.ndarray):
        """`span`: above all numbers; `frequent`: ascending numbers."""
        self.buckets, self.span, self.frequent = buckets, span, frequent

    def number(self, told: pd.DataFrame) -> np.ndarray:
        """The numbers of a block's words."""
        places = [_unpack(x, "i8") for x in told["places"]]
        numbers = [np.where(p < 0, 0, 1 + p * self.buckets + b) for p, b in zip(places, told["bucket"])]
        return _in_block(told, numbers)

    def often(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of the numbers are frequent words, their places among those)"""
        at = np.searchsorted(self.frequent, numbers)
        is_frequent = np.append(self.frequent, -1)[at] == numbers
        return is_frequent, at[is_frequent]

    def of(self, tokens: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
        """(tokens that follow a known word, the pair of each, the pairs' first words, their second
        words, the pairs by bucket). Before a text's first token comes the end of another; the last
        one's end comes before the first text."""
        before = number[np.roll(tokens, 1)]
        after = np.flatnonzero(before)
        pairs, where = np.unique(before[after] * self.span + number[tokens[after]], return_inverse=True)
        first, second = np.divmod(pairs, self.span)
        return after, where, first, second, _split((np.where(self.often(first)[0], second, first) - 1) % self.buckets)


def _runs(numbers: np.ndarray) -> np.ndarray:
    """For each of some ascending numbers, how many different ones come before it."""
    return np.cumsum(np.diff(numbers, prepend=numbers[:1]) != 0)


def _count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words in batch["words"]:
            cells, n = np.unique(spelling_cells(_unpack_words(words))[0], return_counts=True)
            yield pd.DataFrame({"cell": cells, "n": n})


def score_texts(documents: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, `held_out`, `n_tokens`, `n_known` (tokens that training texts
    hold), `train_tokens`, `base_score` (log10 probability under smoothed word frequencies) and
    `score` (log10 probability under the model). A document's perplexity is
    10 ** (-score / n_tokens).

    The model learns from all documents whose boolean column `held_out` is false. Null and empty
    texts are the end alone. Repeated rows count and are scored each. `base_score` takes all words
    that no training text holds for one unknown word; `score` spells each of them. Other columns
    are ignored."""
    spark = documents.sparkSession
    buckets = math.ceil(max(1, documents.count()) / DOCUMENTS_PER_BUCKET)
    chosen = documents.select(F.col(key).cast("bigint").alias("key"), F.col(held_out).alias("held_out"), F.col(text).alias("text"))
    def stored(df: DataFrame) -> DataFrame:
        return materialize(df, spark, "language-model")

    blocks = stored(_cut_blocks(chosen))
    told = stored(
        blocks.drop("keys").mapInPandas(lambda rows: _deal_words(rows, buckets), "block string, bucket int, ids binary, words binary, counts binary")
        .groupBy("bucket").applyInPandas(_count_words, COUNTED)
    )
    vocabulary, answers = told.where("block is null"), told.where("block is not null")
    n, types, most = (x or 0 for x in vocabulary.agg(F.sum("n"), F.sum("types"), F.max("types")).head())
    letters = (
        vocabulary.where("words is not null").select("words").mapInPandas(_count_letters, "cell bigint, n bigint")
        .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas()
    )
    spelling = spark.sparkContext.broadcast(Spelling(letters["cell"].to_numpy(np.int64), letters["n"].to_numpy(np.int64)))

    def find_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The numbers of a bucket's frequent words, and how many words are above each share."""
        for batch in batches:
            for bucket, counts in zip(batch["bucket"], batch["counts"]):
                counts = _unpack(counts, "i8")
                above = np.searchsorted(-counts, -n * 0.5 ** (np.arange(HALVINGS) + 0.5))
                yield pd.DataFrame([(bucket, 1 + np.flatnonzero(counts * SPREAD_SHARE >= n) * buckets + bucket, above)], columns=["bucket", "frequent", "above"])

    # At most SPREAD_SHARE words are frequent, as their shares add up to one.
    found = vocabulary.select("bucket", "counts").mapInPandas(find_frequent, "bucket int, frequent array<bigint>, above array<bigint>").collect()
    pairs = Pairs(buckets, 1 + buckets * (most + 1), np.array(sorted(x for r in found for x in r.frequent), np.int64))
    above = np.full((buckets, HALVINGS), most)
    for r in found:
        above[r.bucket] = r.above
    steps = spark.sparkContext.broadcast((above + np.arange(buckets)[:, None] * (most + 1)).ravel())

    def shares(numbers: np.ndarray) -> np.ndarray:
        """The words' shares of all words, as powers of two."""
        place, bucket = np.divmod(np.maximum(numbers, 1) - 1, buckets)
        return 0.5 ** (np.searchsorted(steps.value, bucket * (most + 1) + place, "right") - bucket * HALVINGS)

    def deal_pairs(held: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        """The pairs of a block by bucket, with their counts in training texts."""
        text = held.iloc[0]
        after, where, first, second, dealt = pairs.of(_unpack(text["tokens"], "i4"), pairs.number(told))
        times = np.bincount(where, _learned(text["held_out"], text["lengths"])[after], len(first)).astype(np.int64)
        return pd.DataFrame(
            [(text["block"], b, _pack_rising(first[at]), _pack(second[at]), _pack(times[at])) for b, at in dealt],
            columns=["block", "bucket", "first", "second", "n"],
        )

    def seat_pairs(asked: pd.DataFrame) -> pd.DataFrame:
        """A row per block: customers and tables of its pairs, the tables of their first words'
        restaurants, and the discount for a table. A row per bucket of second words: their tables. A
        row with the parts of frequent words' restaurants: what they leave to the parent."""
        firsts = [_unpack_rising(x) for x in asked["first"]]
        first, second = np.concatenate(firsts), np.concatenate([_unpack(x, "i8") for x in asked["second"]])
        keys, where = np.unique(first * pairs.span + second, return_inverse=True)
        first, second = np.divmod(keys, pairs.span)
        customers = np.bincount(where, np.concatenate([_unpack(x, "i8") for x in asked["n"]]), len(keys)).astype(np.int64)
        contexts, room = np.unique(first, return_inverse=True)
        spread, place = pairs.often(contexts)
        bucket = asked["bucket"].iloc[0]
        discount, total, tables = seat_words(np.random.default_rng(bucket), customers, shares(second), room, np.where(spread, buckets, 1))
        in_room = np.bincount(room, total, len(contexts)).astype(np.int64)
        rows, begin = [], 0
        for block, held in zip(asked["block"], firsts):
            here = where[begin:begin + len(held)]
            begin += len(held)
            rows.append((bucket, block, None, _pack(total[here]), _pack(customers[here]), _pack(in_room[np.unique(room[here])]), discount, None, None))
        words, where = np.unique(second[tables > 0], return_inverse=True)
        tables = np.bincount(where, tables[tables > 0], len(words)).astype(np.int64)
        for b, at in _split((words - 1) % buckets):
            rows.append((b, None, _pack_rising((words[at] - 1) // buckets), _pack(tables[at]), None, None, None, None, None))
        rows.append((bucket, None, None, None, None, None, None, place, discount * in_room[spread]))
        return pd.DataFrame(rows, columns=["bucket", "block", "places", "tables", "customers", "in_room", "discount", "frequent", "parts"])

    seated = stored(
        blocks.drop("keys", "words").groupBy("block").cogroup(answers.select("block", "bucket", "ids", "places").groupBy("block"))
        .applyInPandas(deal_pairs, "block string, bucket int, first binary, second binary, n binary")
        .groupBy("bucket").applyInPandas(
            seat_pairs,
            "bucket int, block string, places binary, tables binary, customers binary, in_room binary, discount double, frequent array<bigint>, parts array<double>",
        )
    )
    left_by_frequent = np.zeros(len(pairs.frequent))
    parts = seated.where("frequent is not null").select(F.explode(F.arrays_zip("frequent", "parts")).alias("x"))
    for r in parts.groupBy("x.frequent").agg(F.sum("x.parts").alias("left")).collect():
        left_by_frequent[r.frequent] = r.left

    def seat_parent(known: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        """What the words of one bucket keep in the shared parent, and sums over them."""
        bucket, words, types = known[["bucket", "words", "types"]].iloc[0]
        customers = np.zeros(types, np.int64)
        for places, more in zip(tables["places"], tables["tables"]):
            customers[_unpack_rising(places)] += _unpack(more, "i8")
        spelled = 10 ** spelling.value.words(_unpack_words(words)) if types else np.zeros(0)
        discount, total, _ = seat_words(np.random.default_rng(bucket), customers, spelled, np.zeros(types, np.int64), np.array([buckets]))
        return pd.DataFrame([(bucket, _pack(customers - discount * total), float(customers.sum()), discount * total.sum())], columns=["bucket", "own", "customers", "left"])

    parent = stored(
        vocabulary.select("bucket", "words", "types").groupBy("bucket")
        .cogroup(seated.where("places is not null").select("bucket", "places", "tables").groupBy("bucket"))
        .applyInPandas(seat_parent, "bucket int, own binary, customers double, left double")
    )
    customers, left = (x or 0.0 for x in parent.agg(F.sum("customers"), F.sum("left")).head())
    pull = (STRENGTH + left) / (STRENGTH + customers)

    def rate_words(told: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        """What each block's words score after any word, in the block's order."""
        known, asked = told[told["block"].isna()].iloc[0], told[told["block"].notna()]
        chances = _unpack(parent["own"].iloc[0], "f8") / (STRENGTH + customers)
        if len(chances):
            chances += pull * 10 ** spelling.value.words(_unpack_words(known["words"]))
        # The last stands for words that are not known.
        scores, rated = np.log10(np.append(chances, 1)), []
        for places, words in zip(asked["places"], asked["words"]):
            places = _unpack(places, "i8")
            score = scores[places]
            if words is not None:
                score[places < 0] = math.log10(pull) + spelling.value.words(_unpack_words(words))
            rated.append(_pack(score.astype(np.float32)))
        return asked[["block", "bucket"]].assign(score=rated)

    rated = told.select("bucket", "block", "places", "words").groupBy("bucket").cogroup(parent.groupBy("bucket")).applyInPandas(
        rate_words, "block string, bucket int, score binary"
    )

    def sum_texts(held: pd.DataFrame, rates: pd.DataFrame) -> pd.DataFrame:
        text, told = held.iloc[0], rates[rates["ids"].notna()]
        scores = rates[rates["score"].notna()].set_index("bucket")["score"]
        counts = _in_block(told, [_unpack(x, "i8") for x in told["counts"]])
        score = _in_block(told, [_unpack(scores[b], "f4") for b in told["bucket"]]).astype(float)
        base = np.log10((counts + PSEUDO_COUNT) / (n + PSEUDO_COUNT * (types + 1)))
        tokens, begins = _unpack(text["tokens"], "i4"), np.cumsum(text["lengths"]) - text["lengths"]
        after, where, first, _, dealt = pairs.of(tokens, pairs.number(told))
        own, left = np.zeros((2, len(first)))
        seats = rates[rates["tables"].notna()].set_index("bucket")
        for b, at in dealt:
            tables, customers, in_room, discount = seats.loc[b, ["tables", "customers", "in_room", "discount"]]
            own[at] = _unpack(customers, "i8") - discount * _unpack(tables, "i8")
            left[at] = discount * _unpack(in_room, "i8")[_runs(first[at])]
        is_frequent, place = pairs.often(first)
        left[is_frequent] = left_by_frequent[place]
        # The sum of both shares; the second alone may be too small for a plain number.
        room = STRENGTH + counts[np.roll(tokens, 1)[after]]
        rates_here = score[tokens]
        inherited = rates_here[after] + np.log10((STRENGTH + left[where]) / room)
        seen = own[where] / room
        rates_here[after] = np.where(seen > 0, np.log10(np.where(seen > 0, seen, 1) + 10 ** inherited), inherited)
        return pd.DataFrame({
            "key": pd.array(text["keys"], "Int64"), "held_out": text["held_out"], "n_tokens": text["lengths"],
            "n_known": np.add.reduceat(counts[tokens] > 0, begins, dtype=np.int64), "train_tokens": n,
            "base_score": np.add.reduceat(base[tokens], begins), "score": np.add.reduceat(rates_here, begins),
        })

    rates = answers.select("block", "bucket", "ids", "places", "counts").unionByName(rated, allowMissingColumns=True).unionByName(
        seated.where("block is not null").select("block", "bucket", "tables", "customers", "in_room", "discount"), allowMissingColumns=True
    )
    return blocks.drop("words").groupBy("block").cogroup(rates.groupBy("block")).applyInPandas(
        sum_texts, "key bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ).withColumnRenamed("key", key)
