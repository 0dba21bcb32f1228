"""Language-model scoring by context-tree weighting over bytes.

A text is read as its lower-cased words with one space between them and one end sign. Each byte is
eight binary decisions, and each decision has a Krichevsky-Trofimov estimate in every context from none up
to the last five bytes. Working up from the deepest contexts, the tree weighs at each node how well
stopping there explains the whole training text against going deeper; a prediction mixes all depths by
these weights. The counts cover every training text, and every context seen there has a node of its own.
Where training saw nothing, the next shorter context predicts.

All contexts that end in the same two bytes form a branch of the tree, which one task can work out; only what is above the
branches is put together in one place. Chances in frequent contexts are sent to all workers, and texts are joined with those in the others.

For comparison, each text also gets the score of a unigram word model. Null texts are empty; an empty text
is one end sign. Repeated rows and null ids keep rows of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T
from cratedig.workspace import new_run_dir, shared_dir

DEPTH = 5
#: Contexts that hold over one such share of all bytes are sent to all workers: there are fewer than this many.
CONTEXTS = 1_000_000
#: Contexts of so many bytes are the first of their branch.
BRANCH = 2
_STEP = 1 << 18
_END = 0xFF
#: Words over one such share of all training words are broadcast: there are fewer than this many.
FREQUENT = 2_000_000
#: Stands for the end sign among hashed words.
_END_WORD = 0


def _grams(words: T.Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with those before it, and where each text begins, with the end last.

    The byte itself takes the lowest 8 bits, the nearest before it the next. Before a text are spaces.
    """
    data, begin = words.joined()
    empty = np.flatnonzero(np.diff(words.first) == 0)
    data = np.insert(data, begin[words.first[empty]], _END)
    starts = begin[words.first] + np.searchsorted(empty, np.arange(len(words.first)))
    data[starts[1:] - 1] = _END
    out = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), 0x20, np.uint64)
        before[back:] = data[:-back]
        for i in range(back):
            # The first bytes of a text; of a shorter one, those of the next, which these hold for as well.
            at = starts[:-1] + i
            inside = at < starts[1:]
            before[at[inside]] = 0x20
        out |= before << np.uint64(8 * back)
    return out, starts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for positive numbers, by Stirling's series eight further on."""
    product = x.copy()
    for i in range(1, 8):
        product *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(values[order], starts) if len(keys) else values


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _levels(grams: np.ndarray, n: np.ndarray, first: int, last: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth, the grams of that many bytes and one more, and their counts."""
    levels = [(grams, n)]
    for depth in range(last, first - 1, -1):
        levels.append(_sums(levels[-1][0] & np.uint64((1 << 8 * (depth + 1)) - 1), levels[-1][1]))
    return levels[:0:-1]


class ContextTree:
    """Nodes by depth and bit: their keys, the log odds of a one, which keep the smallest chances apart from none, and the weight of stopping there."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], above: ContextTree | None = None, below: list[tuple[np.ndarray, np.ndarray]] | None = None):
        """`counts` has, for each depth, the grams of that many bytes and one more, and their counts.

        A branch goes on from the depths of the tree `above`. `below` has, for each bit, nodes under the deepest counts, and the
        log probability of all that was seen there. The like for the first depth here is left in `weighted`.
        """
        self.nodes = [*(above.nodes if above else []), *([None] * 8 for _ in counts)]
        self.weighted = []
        for bit in range(8):
            under = below[bit] if below else None
            for depth in range(len(self.nodes) - 1, len(self.nodes) - 1 - len(counts), -1):
                keys, n = counts[depth - len(self.nodes)]
                one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
                nodes, total = _sums(keys >> np.uint64(8 - bit), np.stack([n * ~one, n * one], 1))
                zeros, ones = total.reshape(-1, 2).astype(np.float64).T
                # Log probability of all that was seen here, by this context alone and by those below it.
                own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
                stop = np.ones(len(nodes))
                if under is not None:
                    parents, weighted = _sums(under[0] & np.uint64((1 << 8 * depth + bit) - 1), under[1])
                    at, inner = _find(parents, nodes)
                    deeper = weighted[at[inner]]
                    both = np.logaddexp(own[inner], deeper)
                    stop[inner] = np.exp(own[inner] - both)
                    own[inner] = both - math.log(2)
                under = nodes, own
                self.nodes[depth][bit] = nodes, np.log((ones + 0.5) / (zeros + 0.5)).astype(np.float32), stop.astype(np.float32)
            self.weighted.append(under)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the bytes before it."""
        return np.concatenate([np.zeros(0), *(self._mix(grams[i : i + _STEP]) for i in range(0, len(grams), _STEP))])

    def _mix(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros(len(grams))
        for bit in range(8):
            # The chance of the bit that is there, be it zero or one.
            sign = np.where(grams >> np.uint64(7 - bit) & np.uint64(1), -1.0, 1.0)
            mixed, left, estimate = np.zeros(len(grams)), np.ones(len(grams)), np.full(len(grams), 0.5)
            open_ = np.arange(len(grams))
            for depth, nodes in enumerate(self.nodes):
                keys, odds, stops = nodes[bit]
                at, here = _find(keys, (grams[open_] & np.uint64((1 << 8 * (depth + 1)) - 1)) >> np.uint64(8 - bit))
                # Nothing seen here: the shorter context takes all the weight that is left.
                mixed[open_[~here]] += left[open_[~here]] * estimate[open_[~here]]
                open_, at = open_[here], at[here]
                estimate[open_] = 1 / (1 + np.exp(sign[open_] * odds[at]))
                mixed[open_] += left[open_] * stops[at] * estimate[open_]
                left[open_] *= 1 - stops[at]
                open_ = open_[left[open_] > 0]
            out += np.log10(mixed)
        return out


def _word_hashes(words: T.Words) -> np.ndarray:
    """Signed hashes of all words, none of which is the end sign's."""
    found = T.hash_spans(words.data, words.starts, words.ends).view(np.int64)
    return np.where(found == _END_WORD, 1, found)


def _count(texts: DataFrame, find) -> DataFrame:
    """(key, n) over the keys that `find` gets from each slice of words of a text column; added up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 0):
            keys = np.sort(find(T.find_words(batch.column(0), T.NOT_SPACE, lower=True)))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].astype(np.int64)), pa.array(np.diff(np.append(first, len(keys))))], names=["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a new table in the shared folder; columns of numbers take less room there than in a checkpoint."""
    path = new_run_dir(df.sparkSession, "context_tree")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _nothing(depths: int) -> ContextTree:
    """A tree of so many depths that has seen nothing."""
    return ContextTree([(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * depths)


def _branches(grams: DataFrame) -> DataFrame:
    """Grams dealt so that each branch of the tree is in one task."""
    return grams.repartition(F.shiftright("key", 8).bitwiseAND((1 << 8 * BRANCH) - 1))


def _columns(batches: Iterator[pa.RecordBatch], schema: list[str]) -> list[np.ndarray]:
    """The columns of all batches, of which there may be none."""
    found = list(batches)
    return [np.concatenate([np.zeros(0, np.int64), *(b.column(c).to_numpy() for b in found)]) for c in schema]


@dataclass
class Model:
    """The tree of a corpus: the `grams` (key, n) of all its texts, and what is `above` the branches."""

    grams: DataFrame
    above: ContextTree

    def chances(self, others: DataFrame) -> DataFrame:
        """(key, log10, frequent) of the model's grams and of `others` (key, n), counted in texts not learned from.

        `frequent` tells whether the context holds over one in `CONTEXTS` of all bytes, learned from or not.
        """
        rows = self.grams.withColumn("learned", F.col("n")).unionByName(others.withColumn("learned", F.lit(0).cast("long")))
        above, least = self.above, (rows.agg(F.sum("n")).first()[0] or 0) // CONTEXTS

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, n, learned = _columns(batches, ["key", "n", "learned"])
            grams, both = _sums(key.view(np.uint64), np.stack([n, learned], 1))
            n, learned = both.reshape(-1, 2).T
            seen = learned > 0
            tree = ContextTree(_levels(grams[seen], learned[seen], BRANCH, DEPTH), above)
            contexts, total = _sums(grams >> np.uint64(8), n)
            frequent = total[_find(contexts, grams >> np.uint64(8))[0]] > least if len(grams) else seen
            for i in range(0, len(grams), _STEP):
                part = slice(i, i + _STEP)
                yield pa.RecordBatch.from_arrays([pa.array(grams[part].view(np.int64)), pa.array(tree.log10(grams[part])), pa.array(frequent[part])], names=["key", "log10", "frequent"])

        return _branches(rows).mapInArrow(run, "key long, log10 double, frequent boolean")

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each of a few grams after the bytes before it."""
        branch = F.shiftright("key", 8).bitwiseAND((1 << 8 * BRANCH) - 1)
        wanted = np.unique(grams >> np.uint64(8) & np.uint64((1 << 8 * BRANCH) - 1))
        key, n = _columns(self.grams.where(branch.isin(wanted.tolist())).toArrow().to_batches(), ["key", "n"])
        return ContextTree(_levels(key.view(np.uint64), n, BRANCH, DEPTH), self.above).log10(grams)


def fit(texts: DataFrame) -> Model:
    """The tree of a one-column DataFrame of training texts."""
    grams = _written(_count(texts, lambda words: _grams(words)[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n = _columns(batches, ["key", "n"])
        for bit, (nodes, weighted) in enumerate(ContextTree(_levels(key.view(np.uint64), n, BRANCH, DEPTH), _nothing(BRANCH)).weighted):
            nodes, weighted = _sums(nodes & np.uint64((1 << 8 * (BRANCH - 1) + bit) - 1), weighted)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), bit)), pa.array(nodes.view(np.int64)), pa.array(weighted)], names=["bit", "node", "weighted"])

    # A few ten thousand rows at most, whatever the corpus.
    bit, node, weighted = (c.to_numpy() for c in _branches(grams).mapInArrow(run, "bit long, node long, weighted double").groupBy("bit", "node").agg(F.sum("weighted")).toArrow().columns)
    key, n = _columns(grams.groupBy(F.col("key").bitwiseAND((1 << 8 * BRANCH) - 1).alias("key")).agg(F.sum("n").alias("n")).toArrow().to_batches(), ["key", "n"])
    below = [(node[bit == b].view(np.uint64), weighted[bit == b]) for b in range(8)]
    return Model(grams, ContextTree(_levels(key.view(np.uint64), n, 0, BRANCH - 1), below=below))


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, trained, n_tokens, n_known, train_tokens, base_score, score) of every row; `train` tells which rows to learn from."""
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(train, F.lit(False)).alias("trained"), F.col(f"`{text}`").alias("text"))
    learned = docs.where("trained").select("text")
    chances = _written(fit(learned).chances(_count(docs.where("not trained").select("text"), lambda w: _grams(w)[0])))
    often = chances.where("frequent").select("key", "log10").toArrow().sort_by("key")
    tree = spark.sparkContext.broadcast((often["key"].to_numpy().view(np.uint64), often["log10"].to_numpy().astype(np.float32)))

    words = _written(_count(learned, lambda w: np.append(_word_hashes(w), np.full(len(w.first) - 1, _END_WORD))))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where((F.col("n") > total // FREQUENT) | (F.col("key") == _END_WORD)).toArrow().sort_by("key")
    scale = math.log10(total + distinct + 1)
    known = spark.sparkContext.broadcast((frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0) - scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = known.value
        for batch in T.slices(batches, 2):
            found = T.find_words(batch.column(2), T.NOT_SPACE, lower=True)
            grams, starts = _grams(found)
            order = np.argsort(grams)
            new = np.append(True, grams[order[1:]] != grams[order[:-1]])
            at, sent = _find(tree.value[0], grams[order[new]])
            found_logs = np.zeros(len(at))
            found_logs[sent] = tree.value[1][at[sent]]
            logs_of_bytes, left = np.empty(len(grams)), np.empty(len(grams), bool)
            logs_of_bytes[order], left[order] = (values[np.cumsum(new) - 1] for values in (found_logs, ~sent))
            score = np.add.reduceat(logs_of_bytes, starts[:-1])
            rare_grams = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left))[starts].astype(np.int32)), pa.array(grams[left].view(np.int64)))
            n = np.diff(found.first)
            hashes = _word_hashes(found)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1) if len(keys) else np.zeros(len(hashes), int)
            here = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            base = T.per_text(np.where(here, logs[at] if len(keys) else 0.0, 0.0), found.first)
            end = np.flatnonzero(keys == _END_WORD)
            base += logs[end[0]] if len(end) else -scale
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(T.per_text(~here, found.first))]).astype(np.int32)), pa.array(hashes[~here]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n + 1), pa.array(T.per_text(here, found.first) + len(end)), pa.array(base), pa.array(score), rare, rare_grams],
                names=["id", "trained", "n_tokens", "n_known", "base_score", "score", "rare", "rare_grams"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    scored = docs.mapInArrow(run, f"id {kind}, trained boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_grams array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Words that are left are rare in training, so no key of this join is large there.
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - scale).alias("more"), F.count("n").alias("found"))
    # The same goes for bytes in contexts that are left.
    rest = scored.select("row", F.explode("rare_grams").alias("key")).join(chances.where("not frequent"), "key")
    rest = rest.groupBy("row").agg(F.sum("log10").alias("rest"))
    none = F.lit(0)
    return scored.join(rare, "row", "left").join(rest, "row", "left").select(
        "id", "trained", "n_tokens", (F.col("n_known") + F.coalesce("found", none)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", none)).alias("base_score"),
        (F.col("score") + F.coalesce("rest", none)).alias("score"),
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of every document, learned from six documents in seven."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    scored = score_texts(spark.read.parquet(f"{base}/documents.parquet"), fold != 2)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
