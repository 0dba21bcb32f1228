"""All steps of the corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline as P

from cratedig.llm import quality, tokens

SCHEMA = "doc_id long, text string, lang string, `Quality Score` double, `row` string, Contamination string"


def corpus(pick):
    def good(n):
        return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(n)) + "."

    benchmark = [good(30) for _ in range(3)]
    docs = [good(pick.randint(30, 90)) for _ in range(120)]
    bad = [" ".join([good(1).upper() + "!!"] * pick.randint(20, 60)) for _ in range(60)]
    odd = [None, "", " ", docs[0], docs[0], f"{benchmark[0]} {good(9)}", "Mr. John Smith saw A" + "c" * 100_000, good(20_000)]
    return docs, bad, odd, benchmark


def write(spark, base, rows, labels, benchmark):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_steps(spark, scratch):
    docs, bad, odd, benchmark = corpus(random.Random(4))
    texts = docs + bad + odd
    rows = [(i, t, "en", 0.5, "x", None) for i, t in enumerate(texts)] + [(5, texts[5], "en", 0.5, "x", None), (None, docs[7], None, None, None, None)]
    labels = [(i, int(i < len(docs)), 0) for i in range(len(docs) + len(bad))]
    base = write(spark, f"{scratch}/in", rows, labels, [(f"b{i}", t) for i, t in enumerate(benchmark)] + [(None, None), ("e", "")])
    kept, seen = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, step in P.STAGES:
        out = step(spark, kept, base)
        out.write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert kept.columns == ["doc_id", "text", "lang", "Quality Score", "row", "Contamination"]
            seen[name] = {(r.doc_id, r.text) for r in kept.collect()}
    at = len(docs) + len(bad)
    good = {i for i, _ in seen["quality"]}
    assert len(good & set(range(len(docs)))) >= 115 and not good & set(range(len(docs), at))
    distinct = [i for i, _ in seen["near_duplicates"]]
    assert len(distinct) == len(set(distinct)) and None not in distinct and not {at + 3, at + 4} & set(distinct) and {0, 5, 7} <= set(distinct)
    assert seen["near_duplicates"] - seen["decontamination"] == {(at + 5, odd[5])} & seen["near_duplicates"]
    assert len(seen["personal_data"]) == len(seen["decontamination"]) and not any("Smith" in (t or "") for _, t in seen["personal_data"])
    encoder = tokens.encoder(tokens.definition(tokens.tokenizer_path()))
    packed = kept.groupBy("doc_id").sum("length").collect()
    lengths = {i: len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in seen["personal_data"]}
    assert {r[0]: r[1] for r in packed} == lengths


def test_empty(spark, scratch):
    base = write(spark, f"{scratch}/in", [], [], [])
    assert P.run(spark, base).count() == 0


def test_statistics_are_computed_once(spark):
    """Filtering by score must not repeat the text statistics for every rule."""
    rules = {(("n_words", True, float(i)), ("distinct_share", False, 0.1 * i)): 1.0 for i in range(9)}
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = quality.keep_good(docs, quality.RuleModel(0.0, rules))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct") == 1
