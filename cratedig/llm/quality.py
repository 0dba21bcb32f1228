"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root to a node
is a rule such as `upper_share > 0.4 AND n_words > 12`. A lasso logistic regression
weighs the rules and drops most of them, and the rest become one Spark column
expression, so scoring needs no Python and runs inside the scan.

The model is fitted on at most about `sample_rows` labelled documents, chosen by a
hash of their id; scoring covers whole texts of all documents. Null and empty
texts have statistics of zero and get a score like any other. If the labelled
rows lack one of the two classes, every score is their mean label, or 0.5 without rows.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_uppercase, digits

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.columns import unused_name

#: A condition is (statistic, whether above, threshold).
Rule = tuple[tuple[str, bool, float], ...]
THRESHOLD = 0.3


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; shares are of its characters or words."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, " ")
    length, n = F.greatest(F.length(text), F.lit(1)), F.size(words)

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / length

    return {
        "n_words": n.cast("double"),
        "word_length": F.length(text) / n,
        "distinct_share": F.size(F.array_distinct(words)) / n,
        "upper_share": share(ascii_uppercase),
        "digit_share": share(digits),
        "stop_share": share(".,;:?"),
        "symbol_share": share("!#$%&*+/<=>@\\^_`{|}~"),
        "line_share": share("\n"),
    }


def _paths(description: str, names: list[str]) -> list[Rule]:
    """The path to every node of every tree, as a forest's description prints them."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        elif found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({c for _, c in path})))
    return sorted(rules)


def _holds(rule: Rule, statistics: str) -> Column:
    held = F.lit(True)
    for name, above, limit in rule:
        value = F.col(f"`{statistics}`.{name}")
        held = held & (value > limit if above else value <= limit)
    return held


@dataclass
class RuleModel:
    """Weighted rules; `score` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: str) -> Column:
        """The score from a struct column of `text_statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _mean_score(mean: float | None) -> RuleModel:
    mean = min(max(0.5 if mean is None else mean, 1e-6), 1 - 1e-6)
    return RuleModel(math.log(mean / (1 - mean)), {})


def fit(texts: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 5e-4) -> RuleModel:
    """Fit rules to a bounded table of (text, label 0 or 1)."""
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    rows = texts.where("label in (0, 1)").select(
        F.col("label").cast("double").alias("label"), F.struct(*[c.alias(k) for k, c in statistics.items()]).alias("s")
    ).repartition(4).persist()
    try:
        seen = rows.agg(F.min("label"), F.max("label"), F.avg("label")).first()
        if seen[0] == seen[1]:
            return _mean_score(seen[2])
        vectors = rows.withColumn("features", array_to_vector(F.array(*[f"s.{k}" for k in names])))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5).fit(vectors)
        rules = _paths(forest.toDebugString, names)
        if not rules:
            return _mean_score(seen[2])
        held = F.array(*[_holds(r, "s").cast("double") for r in rules])
        model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=40, standardization=False).fit(
            rows.select("label", array_to_vector(held).alias("features"))
        )
    finally:
        rows.unpersist()
    return RuleModel(model.intercept, {r: w for r, w in zip(rules, model.coefficients.toArray().tolist()) if w})


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = 20_000) -> DataFrame:
    """(text, label) of about `sample_rows` documents of the training fold, or all if fewer."""
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~held_out("doc_id"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < int(share * (1 << 50)))
    # At most about sample_rows pairs of numbers, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(doc_id: str) -> Column:
    """The test fold: a fifth of the documents, by a checksum of the id. Null ids are not in it."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def score_documents(docs: DataFrame, model: RuleModel, text: str = "text", out: str = "score") -> DataFrame:
    """`docs` with one more column, the score of its text."""
    name = unused_name(docs, "text statistics")
    values = F.struct(*[c.alias(k) for k, c in text_statistics(F.col(f"`{text}`")).items()])
    # As an exploded row the statistics are computed once, however often rules and later filters use them.
    return docs.withColumn(name, F.explode(F.array(values))).withColumn(out, model.score(name)).drop(name)


def keep_good(docs: DataFrame, model: RuleModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose text scores at least `threshold`."""
    score = unused_name(docs, "quality score")
    return score_documents(docs, model, text, score).where(F.col(f"`{score}`") >= threshold).drop(score)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the test fold."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = fit(labelled_sample(docs, spark.read.parquet(f"{base}/labels.parquet"), "quality"))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
