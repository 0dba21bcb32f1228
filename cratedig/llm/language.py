"""Language identification by words first, then by ever shorter character n-grams.

A word seen in training is scored by its log frequency in each language. Any other
word is scored by its character n-grams of the greatest length, from 4 down to 1,
of which training knows at least one. A text's language is that with the
greatest sum over its words; the score is its share of the likelihood.

The model is fitted on a bounded sample of labelled texts (about `sample_rows` of each language, or all
if there are fewer) and keeps the `table_rows` most frequent words and n-grams of each language, so it can be broadcast; whole texts of
all documents are scored. Texts that are null or have no letter are `und` with score 0,
as is every text if no labelled text was given. Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T

MAX_GRAM = 4
UNKNOWN = "und"
#: Lower-case ASCII letters and all non-ASCII characters.
_LETTERS = T.byte_table(bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]))


def _code_points(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words in a row as hashed numbers, and where each word begins."""
    texts = [w.decode() for w in words]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return T.mix(points + np.uint64(1)), np.cumsum([0, *map(len, texts)])


class _Table:
    """Log frequencies by language, found by a 64-bit hash of the word or n-gram."""

    def __init__(self, hashes: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: int):
        self.keys, place = np.unique(hashes, return_inverse=True)
        table = np.full((len(self.keys), languages), 0.5)
        np.add.at(table, (place, language), counts)
        self.logs = np.log(table / table.sum(0)).astype(np.float32) if len(table) else table.astype(np.float32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1) if len(self.keys) else np.full(len(hashes), -1)


class LanguageModel:
    """Word and n-gram tables of each language."""

    def __init__(self, words: pa.Table, grams: pa.Table):
        self.languages = sorted(set(words["lang"].to_pylist()))
        number = {x: i for i, x in enumerate(self.languages)}

        def table(rows: pa.Table, hashes: np.ndarray) -> _Table:
            language = np.array([number[x] for x in rows["lang"].to_pylist()], np.int64)
            return _Table(hashes, language, rows["n"].to_numpy(), len(number))

        found = T.find_words(words["word"], np.ones(256, bool), lower=False)
        self.words = table(words, T.hash_spans(found.data, found.starts, found.ends))
        sizes = pc.utf8_length(grams["word"])
        self.grams = {}
        for n in range(1, MAX_GRAM + 1):
            rows = grams.filter(pc.equal(sizes, n))
            points, first = _code_points([x.encode() for x in rows["word"].to_pylist()])
            self.grams[n] = table(rows, T.hash_windows(points, n)[first[:-1]] if len(points) >= n else np.zeros(0, np.uint64))

    def _unseen(self, words: list[bytes]) -> np.ndarray:
        """Scores of words that training lacks."""
        points, first = _code_points(words)
        out, open_ = np.zeros((len(words), len(self.languages)), np.float32), np.ones(len(words), bool)
        for n in range(MAX_GRAM, 0, -1):
            if len(points) < n or not open_.any():
                continue
            rows = self.grams[n].find(T.hash_windows(points, n))
            at = np.flatnonzero(T.inside(first, n) & (rows >= 0))
            word = np.searchsorted(first, at, "right") - 1
            at, word = at[open_[word]], word[open_[word]]
            for j in range(out.shape[1]):
                out[:, j] += np.bincount(word, self.grams[n].logs[rows[at], j], len(words)) / n
            open_[word] = False
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and score of each text."""
        texts = texts.fill_null("")
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        words = T.find_words(pc.utf8_lower(texts), _LETTERS, lower=False)
        hashes = T.hash_spans(words.data, words.starts, words.ends)
        rows = self.words.find(hashes)
        missing = np.flatnonzero(rows < 0)
        order = missing[np.argsort(hashes[missing], kind="stable")]
        new = np.ones(len(order), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        rows[order] = len(self.words.keys) + np.cumsum(new) - 1
        sample = order[new]
        unseen = self._unseen([words.data[a:b].tobytes() for a, b in zip(words.starts[sample], words.ends[sample])])
        logs = np.concatenate([self.words.logs, unseen])
        total = np.stack([T.per_text(logs[rows, j].astype(float), words.first) for j in range(len(self.languages))], 1)
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters.tolist())], np.where(letters, score, 0.0)


def fit(texts: DataFrame, table_rows: int = 300_000) -> LanguageModel:
    """Fit to a bounded table of (text, lang)."""
    words = texts.where("lang is not null").select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), F.lit(0))).alias("word")
    ).groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    try:
        grams = words.select("lang", "n", "word", F.explode(F.sequence(F.lit(1), F.lit(MAX_GRAM))).alias("size")).where("length(word) >= size")
        grams = grams.select("lang", "n", F.explode(F.expr("transform(sequence(1, length(word) - size + 1), i -> substring(word, i, size))")).alias("word"))
        grams = grams.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
        keep = [t.withColumn("place", place).where(F.col("place") <= table_rows).drop("place").toArrow() for t in (words, grams)]
    finally:
        words.unpersist()
    return LanguageModel(*keep)


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """`docs` with the predicted language and its score; the two names must be new."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)
    schema = docs.withColumns({names[0]: F.lit(""), names[1]: F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, at):
            lang, score = shared.value.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], names=[*batch.schema.names, *names])

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str) -> Column:
    """The test fold: a quarter of the documents, by a checksum of the id. Null ids are not in it."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str, sample_rows: int = 5_000) -> DataFrame:
    """The language of every document, learned from about `sample_rows` labelled ones of each language outside the test fold."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    known = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < F.lit(float(sample_rows << 50)) / F.col("size")
    model = fit(known.join(F.broadcast(sizes), "lang").where(chosen))
    return add_language(docs.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
