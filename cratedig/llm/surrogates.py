"""Personal data replaced by surrogates, with DataFrame functions only.

Emails, phone, card and bank account numbers, network addresses, keys and passwords, and names after a
title are found by pattern; a name found so is also replaced where it stands without a title in the same text. Each gets a surrogate derived from a secret key and the value, so the same person or
number gets the same one in every document, however it is punctuated. Surrogates look like what
they replace: digits for digits, letters for letters of the same case, given names of the same
gender, names in the same script. Surrogates that two values share, or that are real values of
the corpus, are derived again until all are distinct.

Only texts with personal data are joined, row by row, with the surrogates of their own
values. Null and empty texts, and texts without personal data, stay as they are, as do all other columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.workspace import shared_dir

_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señora|Madame|Mme|госпожа"
_MALE = "Mr|Sir|Herr|Señor|Monsieur|господин"
_SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s?[=:]\s?[\"']?"
#: A secret that is masked already: one sign over and over.
_MASK = r"^([^\p{L}\d])\1*[.,;:)\]}>]*$"
# Repeated groups are possessive: they take no more stack for long words, and nothing after them could match anyway.
#: A capital and what follows it, without the ending of a possessive.
_LATER_PART = r"['-](?!s(?!\p{L}))\p{L}++"
_NAME = rf"\p{{Lu}}(?:\p{{L}}++(?:{_LATER_PART})*+|(?:{_LATER_PART})++)"
_HEX = r"[\da-fA-F]{1,4}"
#: Capitalised words that can follow "Miss" or "Sir" in a title or heading and are no names.
_NO_NAMES = "A All An And Any Are As At But By For From He Her His How If In Is It Its My No Not Of On One Or Our Out She So Some That The Their These They This Those To Was We What When Who With You Your".split()
#: Patterns by kind, each with what may not stand before it; at one place the first that matches counts.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]+@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++)++",
    "secret": _SECRET + r"[^\s\"']{6,}",
    "key": r"(?<![\p{L}\d])(?:(?:AKIA|ASIA)[A-Z\d]{16}|(?:gh[pousr]_|sk-)[A-Za-z\d_-]{16,})",
    "address": r"(?<![\p{L}\d]|\d\.)(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "address6": rf"(?<![\p{{L}}\d:.])(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\p{{L}}\d:])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2} ?[A-Z\d]{4} ?\d{4} ?\d{3}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){0,6}(?![\p{L}\d])",
    "phone": r"(?:\+\d{1,3}[ .-]?|(?=\()|(?<!\d|\d[.-])|(?<=(?<!\d)1[.-]))(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "social": r"(?<!\d|\d[.-])\d{3}-\d{2}-\d{4}(?!\d)",
    "card": r"(?<![\p{L}\d_%-]|\d\.)\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"(?<![\p{{L}}\d])(?:{_FEMALE}|{_MALE})\.? {_NAME}(?: {_NAME})?",
}
_P = PATTERNS
# Looking at every character costs most, so a first look at the next one rules out most patterns.
_ANY = rf"{_P['email']}|(?=[A-Z]{{2}}\d){_P['account']}|(?={_HEX}:){_P['address6']}|(?=[apstAPST]){_P['secret']}|(?=[AgsFHMSг])(?:{_P['key']}|{_P['name']})|(?=[\d+(])(?:{_P['address']}|{_P['phone']}|{_P['social']}|{_P['card']})"
_MENTION = r"(?<![\p{L}\d])" + _NAME

#: Beginnings and endings of invented names, by script and use.
_SYLLABLES = {
    "latin": {"female": ("Mar El An Ros Hel Jul Cam Nor Vic Lu", "a ina ella ia etta ena isa ora"), "male": ("Mar El An Rob Hel Jul Cam Nor Vic Lu", "o in an us ert ian or ens"), "family": ("Ash Brook Hart Lind Mor Stan Wal West Nor Berg", "er man sen field ford well ton ley")},
    "cyrillic": {"female": ("Мар Ел Ан Роз Гал Юл Кам Нор Вик Лю", "а ина елла ия етта ена иса ора"), "male": ("Мар Ел Ан Роб Гал Юл Кам Нор Вик Лю", "ин ан ус ерт иан ор енс ей"), "family": ("Бел Вол Зор Кар Лун Мор Нов Рож Сок Тих", "ов ин ский енко ук ман ер ич")},
}


def _kind(value: Column) -> Column:
    kind = F.lit("phone")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _parts(value: Column) -> Column:
    """What of a value is replaced, in order: an array of (kind, raw); `keep` stays."""
    kind = _kind(value)

    def part(kind: Column | str, raw: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), raw.alias("raw"))

    words = F.split(value, " ")
    gender = F.when(value.rlike(f"^(?:{_FEMALE})\\b"), "female").otherwise("male")
    names = F.when(
        F.size(words) > 2, F.array(part("keep", F.concat(words[0], F.lit(" "))), part(gender, words[1]), part("keep", F.lit(" ")), part("family", words[2]))
    ).otherwise(F.array(part("keep", F.concat(words[0], F.lit(" "))), part("family", words[1])))
    fixed = F.regexp_extract(value, f"^({_SECRET}|AKIA|ASIA|gh[pousr]_|sk-|\\+\\d{{1,3}}(?=[ .(-])|[A-Z]{{2}}(?=\\d{{2}}[ A-Z\\d]+$))", 1)
    raw = F.substr(value, F.length(fixed) + 1)
    rest = F.array(part("keep", fixed), part(F.when(raw.rlike(_MASK), "keep").otherwise(kind), raw))
    return F.when(kind == "name", names).otherwise(rest)


def _plain(kind: Column, value: Column) -> Column:
    """What tells a value from others of its kind: the digits of numbers, all but case of names and emails, else everything but signs at the end."""
    exact = F.regexp_replace(value, r"(?<=[\p{L}\d])[^\p{L}\d]+$", "")
    return F.when(kind.isin("phone", "social", "card"), F.regexp_replace(value, r"\D", "")).when(kind == "account", F.regexp_replace(value, " ", "")).when(kind.isin("secret", "key", "address"), exact).otherwise(F.lower(value))


def _number(digest: Column, at: Column | int, digits: int = 4) -> Column:
    """A number from the hexadecimal digits of a digest."""
    return F.conv(F.substr(digest, F.lit(at) if isinstance(at, int) else at, F.lit(digits)), 16, 10).cast("int")


def _same_shape(raw: Column, digest: Column) -> Column:
    """Digits for digits and letters for letters, the same ones however the value is punctuated."""

    def other(place) -> Column:
        def one(c: Column, i: Column) -> Column:
            n = _number(digest, place(i) % 60 + 1)
            letter = F.substr(F.lit("abcdefghijklmnopqrstuvwxyz"), n % 26 + 1, F.lit(1))
            return F.when(c.rlike(r"\d"), (n % 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c)

        return F.array_join(F.transform(F.split(shape, ""), one), "")

    # Signs alone would stand for themselves.
    shape = F.when(raw.rlike(r"[\p{L}\d]"), raw).otherwise(F.regexp_replace(raw, ".", "x"))
    # Numbers are short. In long secrets signs count too, as looking back from every place would take too long.
    plain = other(lambda i: F.length(F.regexp_replace(F.substr(raw, F.lit(1), i), r"[^\p{L}\d]", "")))
    return F.when(F.length(raw) < 60, plain).otherwise(other(lambda i: i))


def _name(kind: Column, raw: Column, digest: Column, attempt: Column) -> Column:
    """An invented name: a beginning and an ending, and more beginnings when those are used up."""

    def pick(script: str, use: str) -> Column:
        heads, tails = (F.array(*map(F.lit, x.split())) for x in _SYLLABLES[script][use])
        more = F.transform(F.sequence(F.lit(0), F.floor(attempt / 3).cast("int")), lambda i: heads[_number(digest, i % 50 + 5) % 10])
        return F.concat(F.initcap(F.array_join(more, "")), tails[_number(digest, 1) % 8])

    chosen = F.lit(None).cast("string")
    for use in ("female", "male", "family"):
        by_script = F.when(raw.rlike(r"\p{IsCyrillic}"), pick("cyrillic", use)).otherwise(pick("latin", use))
        chosen = F.when(kind == use, by_script).otherwise(chosen)
    return chosen


def _digest(key: str) -> Column:
    """What the surrogate of a row (kind, plain, attempt) is made from."""
    kind = F.when(F.col("kind").isin("female", "male"), "given").otherwise(F.col("kind"))
    return F.sha2(F.concat_ws("|", F.lit(key), kind, "plain", F.col("attempt").cast("string")), 256)


def _surrogate() -> Column:
    """The surrogate of a row (kind, raw, attempt, digest)."""
    kind, raw, attempt, digest = (F.col(c) for c in ("kind", "raw", "attempt", "digest"))
    # Addresses of ranges that are reserved or private, so that no stranger has them.
    octets = [(_number(digest, 4 * i + 1) % (15 if i == 0 else 254) + (240 if i == 0 else 1)).cast("string") for i in range(4)]
    hextets = F.concat(F.lit("fd"), F.substr(digest, F.lit(1), F.lit(2)), *[F.concat(F.lit(":" if i < 4 else "::"), F.substr(digest, F.lit(4 * i), F.lit(4))) for i in range(1, 5)])
    mail = F.concat(F.translate(F.substr(digest, F.lit(1), F.lit(12)), "0123456789", "ghijklmnop"), F.lit("@example.org"))
    # Where a short shape has no free value left, digits are added.
    more = F.translate(F.substr(digest, F.lit(1), F.floor(attempt / 3).cast("int")), "abcdef", "012345")
    return F.when(kind == "email", mail).when(kind == "address", F.concat_ws(".", *octets)).when(kind == "address6", hextets).when(kind.isin("female", "male", "family"), _name(kind, raw, digest, attempt)).otherwise(F.concat(_same_shape(raw, digest), more))


def distinct_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """`parts` (kind, raw), without repeats, and a surrogate for each: distinct values get distinct ones, none of them real."""
    rows = parts.distinct().withColumns({"plain": _plain(F.col("kind"), F.col("raw")), "attempt": F.lit(0)})
    while True:
        made = rows.withColumn("digest", _digest(key)).withColumn("surrogate", _surrogate()).withColumn("out", _plain(F.col("kind"), F.col("surrogate"))).checkpoint()
        first = made.groupBy("kind", "out").agg(F.min("plain").alias("owner"))
        real = made.select("kind", F.col("plain").alias("out")).distinct().withColumn("real", F.lit(True))
        clash = made.join(first, ["kind", "out"]).join(real, ["kind", "out"], "left").where("plain <> owner or real")
        clash = clash.select("kind", "plain").distinct().withColumn("again", F.lit(1)).checkpoint()
        if clash.isEmpty():
            return made.select("kind", "raw", "surrogate")
        rows = made.join(clash, ["kind", "plain"], "left").select("kind", "raw", "plain", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with every piece of personal data in `text` replaced."""
    shared_dir(docs.sparkSession)
    column, columns = F.col(f"`{text}`"), [F.col(f"`{c}`") for c in docs.columns]
    found = F.coalesce(column.rlike(_ANY), F.lit(False))
    hits = docs.where(found).select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(column, F.lit(_ANY), F.lit(0)).alias("found")).checkpoint()

    values = hits.select(F.explode("found").alias("value")).distinct().withColumn("parts", _parts(F.col("value"))).checkpoint()
    parts = values.select("value", F.posexplode("parts").alias("at", "part")).select("value", "at", "part.*")
    known = distinct_surrogates(parts.where("kind <> 'keep'").select("kind", "raw"), key)
    piece = F.struct("at", F.coalesce("surrogate", "raw").alias("text"), "kind", "raw")
    whole = parts.join(known, ["kind", "raw"], "left").groupBy("value").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    # Written, so that a value of very many documents can be split in the next join.
    names = F.filter("pieces", lambda p: p.kind.isin("female", "male", "family") & ~p.raw.isin(_NO_NAMES))
    names = F.transform(names, lambda p: F.struct(p.raw.alias("raw"), p.text.alias("text")))
    whole = whole.select("value", F.array_join("pieces.text", "").alias("surrogate"), names.alias("names")).checkpoint()

    own = hits.select("row", F.explode(F.array_distinct("found")).alias("value")).join(whole, "value")
    own = own.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates"), F.array_sort(F.flatten(F.collect_list("names"))).alias("names"))
    own = own.select("row", "surrogates", F.col("names.raw").alias("names"), F.col("names.text").alias("new_names"))

    def renamed(part: Column) -> Column:
        """Text between personal data, with the names that the document has elsewhere after a title."""
        new = lambda word: F.coalesce(F.get("new_names", (F.array_position("names", word) - 1).cast("int")), word, F.lit(""))
        words = F.zip_with(F.split(part, _MENTION, -1), F.regexp_extract_all(part, F.lit(_MENTION), F.lit(0)), lambda a, b: F.concat(a, new(b)))
        return F.when(F.size("names") > 0, F.array_join(words, "")).otherwise(part)

    between = F.split(F.col(f"doc.`{text}`"), _ANY, -1)
    changed = F.array_join(F.zip_with(between, "found", lambda a, b: F.concat(renamed(a), F.coalesce(F.col("surrogates")[b], F.lit("")))), "")
    new = hits.join(own, "row").select(*[changed.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
    return docs.where(~found).select(*columns).unionByName(new)


def documents_without_personal_data(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for personal data; without a key, one is made up for this run."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return replace_personal_data(docs, key or uuid.uuid4().hex)
