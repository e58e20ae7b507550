"""Secrets in texts: candidates judged by a random forest.

Every long word, every value assigned to a name and every published form of a
credential is a candidate.  Most are harmless, so a forest learned from labelled findings removes false positives.
It looks at a candidate's length, how often its characters change their kind,
how much of it dictionary words cover, the path it comes from and its
neighbouring words.  Only published forms of credentials need no judgement.
Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import work_root

#: The forest learns from at most this many findings of either label.
SAMPLE_FINDINGS = 4_000
#: Each kind of example finding occurs this many times among them.
EXAMPLES = 150
#: The dictionary holds this many of the documents' most common words.
DICTIONARY_WORDS = 400
#: Words that are assigned to no name are candidates from this length on.
SHORTEST = 16
#: Shorter secrets are only replaced where they are assigned, as they may be common words elsewhere.
_TELLING = 6

#: Published forms of credentials: cloud access keys, repository and chat tokens, service keys, private keys.
_TOKENS = r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[0-9A-Za-z_-]{35}"
_PRIVATE_KEY = r"-----BEGIN [A-Z ]*+(?<=PRIVATE KEY)-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*+-----"
KNOWN_FORMS = rf"^(?:{_TOKENS}|{_PRIVATE_KEY})$"
#: Names whose values are credentials.
SECRET_NAMES = r"(?i)(passw(or)?d|pwd|passphrase|secret|token|(api|access|private|secret)[_-]?key|credential)s?$"

_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
_SIGN = r"(?:[=:]++>?+)(?!//)"
_QUOTED = r""""(?:[^"\\\r\n]++|\\.)*+"|'(?:[^'\\\r\n]++|\\.)*+'"""
#: A value ends before the next assignment of a query string or list, at a closing quote and before
#: its fifth equals sign or colon: values hold each other, so longer chains would grow with their square.
_PART = rf"""(?:[^\s&;,?"'\\<=:]++|[&;,?](?!\\?["']?{_NAME}\\?["']?[=:])|["'\\<](?=[A-Za-z0-9]))++"""
_PLAIN = rf"{_PART}(?:[=:]++{_PART}){{0,4}}+[=:]*+"
#: The next assignment in the first word of a passage; its value is looked through again for others.
_ASSIGNED = rf"""\G\S*?(?<![A-Za-z0-9_.-])({_NAME})\\?["']?{_SIGN}(?=({_QUOTED}|\\"[^"\\\r\n]++|["']?{_PLAIN}))"""
_SPACED_QUOTE = r"""(?:"[^"\s]*+[^\S\r\n][^"\r\n]*+"|'[^'\s]*+[^\S\r\n][^'\r\n]*+')"""
#: Each word, with the rest of a private key or of a quoted value that begins in it.
_PASSAGES = (rf"(?=([^\s-]*+{_PRIVATE_KEY}|(?<=[=:>]\s{{1,9}})(?={_SPACED_QUOTE})(?:{_QUOTED})"
             rf"|(?:[^\s=:>]++|[=:>](?!{_SPACED_QUOTE}))*+(?:[=:>](?:{_QUOTED}))?+))\S++")
_LED = rf"""(?<![A-Za-z0-9_.-])({_NAME})["')\]]*+\s?[=:]++>?+$"""
_EDGES = r"^[\"'`(\[{<]+|[\"'`)\]}>.,;:!?]+$"
_VALUE_EDGES = r"^[\\\"'`]+|[\\\"'`)\]}>.,;:]+$"
_TEST_PATH = r"(?i)test|example|sample|mock|fixture|docs?/"
#: Code that fetches a value: a member, an element, a call, a variable or a place to fill in.
_EXPRESSION = r"^(?:[A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+|->\w++|::\w++|[\[(].*+)++|[$%<{@].*+)$"
#: A longer neighbour of a candidate is no word.
_LONGEST_WORD = 100

FEATURES = ("length", "changes", "digits", "capitals", "symbols", "covered", "expression", "in_test_path", "assigned", "named", "named_before", "plain_after")


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id, text_key, path, place, value, name, before, after``.

    ``place`` counts the text's words from 0, ``name`` is what the value is assigned to and
    ``before`` and ``after`` are the neighbouring words.  A word can hold several candidates,
    as a query string does.  Null and empty texts have none.
    """
    every = lambda column, pattern, group: F.regexp_extract_all(column, F.lit(pattern), F.lit(group))
    first = lambda passage: F.regexp_extract(passage, r"^\S+", 0)
    at = lambda k: F.when(k >= 0, first(F.get("words", k)))
    telling = lambda w, k: (F.length(w) >= SHORTEST) | w.rlike(r"[=:]|xox") | F.when(k > 0, F.get("words", k - 1).rlike("[=:]>?$")).otherwise(False)
    found = F.filter(F.transform("words", lambda w, k: F.when(telling(w, k), k)), lambda k: k.isNotNull())
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(path).cast("string").alias("path"), every(F.col(text), _PASSAGES, 1).alias("words"))
            .select("doc_id", "text_key", "path", F.explode(F.transform(found, lambda k: F.struct(
                k.alias("place"), F.get("words", k).alias("passage"), at(k - 1).alias("before"), at(k - 2).alias("earlier"), at(k + 1).alias("after")))).alias("c"))
            .select("doc_id", "text_key", "path", "c.*"))
    led = F.regexp_extract(F.concat_ws(" ", "earlier", "before"), _LED, 1)
    own_sign = F.col("passage").rlike(r"^[=:]+>?[^\s=:>]")
    rows = rows.withColumn("led", F.when(own_sign, F.regexp_extract("before", rf"({_NAME})[\"')\]]*$", 1)).otherwise(led))
    joined = F.when(F.col("led") == "", F.col("passage")).otherwise(F.concat("led", F.when(own_sign, "").otherwise("="), "passage"))
    rows = rows.withColumns({"joined": joined, "word": first(F.col("passage"))})
    bare = lambda raw: F.when(raw.rlike(rf"(?s)^(?:{_QUOTED})$"), F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(F.regexp_replace(raw, _VALUE_EDGES, ""))
    rows = rows.withColumns({
        "names": every(F.col("joined"), _ASSIGNED, 1), "values": F.transform(every(F.col("joined"), _ASSIGNED, 2), bare),
        "known": F.concat(every(F.col("word"), rf"(?<![A-Za-z0-9])(?:{_TOKENS})(?![A-Za-z0-9])", 0),
                          F.when(F.col("word").contains("-----BEGIN"), every(F.col("passage"), _PRIVATE_KEY, 0)).otherwise(F.array().cast("array<string>")))})
    whole = F.regexp_replace("word", _EDGES, "")
    alone = (F.col("led") == "") & (F.length(whole) >= SHORTEST) & (F.size("known") == 0) & ~F.col("word").rlike(rf"""^["'(\[{{]*{_NAME}["']?{_SIGN}.""")
    unnamed = F.concat(F.array_except("known", "values"), F.when(alone, F.array(whole)).otherwise(F.array().cast("array<string>")))
    pair = lambda value, name: F.struct(value.alias("value"), name.cast("string").alias("name"))
    each = F.concat(F.zip_with("values", "names", pair), F.transform(unnamed, lambda value: pair(value, F.lit(None))))
    word = lambda name: F.when(F.length(name) <= _LONGEST_WORD, F.col(name))
    return (rows.select("doc_id", "text_key", "path", "place", F.when(F.col("led") == "", word("before")).alias("before"), word("after").alias("after"), F.explode(each).alias("c"))
            .select("doc_id", "text_key", "path", "place", "c.value", "c.name", "before", "after").where(F.col("value").rlike(r"[\p{L}\p{N}]")))


def _named() -> Column:
    """Whether a value is assigned to a secret's name; a plain number of tokens is a count."""
    count = F.col("name").rlike("(?i)tokens?$") & F.col("value").rlike("^[0-9.,]+$")
    return F.coalesce(F.col("name").rlike(SECRET_NAMES) & ~count, F.lit(False))


def labelled_findings(found: DataFrame) -> DataFrame:
    """The candidates that leave no doubt, with their ``label``.

    Published forms and long mixtures of letters and digits under a secret's name are
    secrets.  Addresses, plain words and numbers without a name, and short or spaced values
    of other names are none.  All others stay without a label.
    """
    value, other = F.col("value"), F.col("name").isNotNull() & ~_named()
    random = _named() & (F.length(value) >= SHORTEST) & value.rlike("^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]+=*$")
    harmless = (value.rlike(r"^[^@]+@[^@]+\.[a-zA-Z]+$|^[a-z]+://") | (F.col("name").isNull() & value.rlike(r"^(?:[^0-9]+|[^\p{L}]+)$"))
                | (other & ((F.length(value) < SHORTEST) | value.rlike(r"\s"))))
    return found.withColumn("label", F.when(value.rlike(KNOWN_FORMS) | random, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")


def example_findings(spark: SparkSession, words: list[str]) -> DataFrame:
    """Made-up findings of the kinds that source code and prose hold, with their ``label``.

    Documents seldom show every kind: random keys, passwords and passphrases on one side;
    code that fetches a secret, places to fill in, remarks about passwords, checksums and
    identifiers on the other.
    """
    hexes = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(hexes)), "+/=", "x-7")
    letters = F.translate(hexes, "0123456789abcdef", "etaoinshrdlucmpg")
    draw = lambda seed, low, high: (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(high - low + 1)) + low).cast("int")
    cut = lambda column, low, high: F.substring(column, F.lit(1), draw(low, low, high))
    one_of = lambda values, seed=0: F.get(F.array(*map(F.lit, values)), draw(seed, 0, len(values) - 1))
    common = lambda seed: one_of(words or ["word"], seed)
    year = draw(5, 1, 2099).cast("string")
    plain = one_of(["is", "or", "and", "with"])
    name = one_of(["password", "passwd", "pwd", "secret", "token", "api_key", "access_token", "client_secret", "DB_PASSWORD"], 1)
    field = one_of(["response", "self", "config", "os", "request2", "args"], 2)
    other = one_of(["sha256", "commit", "etag", "request_id", "checksum"], 3)
    maybe = F.when(F.col("id") % 2 == 0, plain)
    kinds = [  # value, name, word before, word after, label
        (cut(hexes, 16, 64), name, None, maybe, 1), (cut(mixed, 8, 43), name, None, maybe, 1), (cut(mixed, 16, 43), None, name, maybe, 1),
        (F.concat_ws(".", F.substring(mixed, 1, 20), mixed, F.reverse(mixed)), name, None, maybe, 1),
        (F.concat(cut(letters, 1, 9), year), name, None, maybe, 1), (F.concat(F.initcap(common(7)), year, one_of(["", "!", "#", "$"])), name, None, maybe, 1),
        (F.concat(cut(letters, 1, 3), (F.col("id") % 10).cast("string"), cut(letters, 0, 2)), name, None, maybe, 1),
        (F.concat(common(8), one_of(["", "-", " "]), common(9), cut(letters, 5, 9)), name, None, maybe, 1), (cut(letters, 12, 28), name, None, maybe, 1),
        (F.concat(field, F.lit("."), one_of(["token", "password", "secret1", "key"])), name, None, maybe, 0),
        (F.concat(field, F.lit(".environ['KEY"), year), name, None, maybe, 0), (F.concat(field, F.lit(".get("), cut(letters, 3, 9)), name, None, maybe, 0),
        (F.concat(one_of(["${", "$", "<", "{{", "%("]), cut(letters, 3, 12), year), name, None, maybe, 0),
        (one_of(["None", "null", "true", "false", "string", "required", "optional", "hidden", "missing"], 4), name, None, maybe, 0),
        (common(6), name, None, plain, 0), (F.substring(year, F.lit(1), draw(6, 1, 2)), name, None, plain, 0),
        (cut(hexes, 16, 64), other, None, maybe, 0), (cut(hexes, 16, 64), None, plain, maybe, 0),
        (F.concat(common(8), F.lit("-"), common(9), F.lit("-"), year), None, plain, maybe, 0)]
    text = lambda part: (F.lit(part) if part is None else part).cast("string")
    rows = F.array(*[F.struct(value.alias("value"), text(name).alias("name"), text(before).alias("before"), text(after).alias("after"), F.lit(float(label)).alias("label"))
                     for value, name, before, after, label in kinds])
    path = F.when(F.col("id") % 5 == 0, "tests/").otherwise("src/")
    return spark.range(EXAMPLES).select(path.alias("path"), F.inline(rows))


def dictionary(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent short words of all documents, longest first."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, 9))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return sorted((r["word"] for r in top), key=lambda w: (-len(w), w))


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """The numbers that the forest judges by, as columns named in FEATURES."""
    value, length = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"[^\p{L}0-9]", "-"), r"\p{Lu}", "A"), r"[\p{L}&&[^A]]", "a"), "[0-9]", "0")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    covered = length - F.length(F.regexp_replace(F.lower("value"), "|".join(words) or "(?!)", ""))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return found.withColumns({
        "length": F.least(length, F.lit(200)).cast("double"), "changes": changes / length,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / length, "capitals": F.length(F.regexp_replace(value, r"[^\p{Lu}]", "")) / length,
        "symbols": F.length(F.regexp_replace(value, r"[\p{L}0-9]", "")) / length, "expression": flag(value.rlike(_EXPRESSION)),
        "covered": covered / length, "in_test_path": flag(F.col("path").rlike(_TEST_PATH)), "assigned": flag(F.col("name").isNotNull()),
        "named": flag(_named()), "named_before": flag(F.col("before").rlike(SECRET_NAMES)),
        "plain_after": flag(F.col("after").rlike(r"^\p{Ll}+$"))})


def secret_findings(docs: DataFrame, findings: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``score`` from 0 to 1.

    ``findings`` are candidates with a ``label`` to learn from; by default example findings
    and those of ``docs`` that leave no doubt.  Published forms of credentials always have
    score 1, and are all that is returned if only one label occurs.  Rows without id, path
    or neighbours are judged like all others; repeated rows give repeated findings.
    """
    work_root(docs.sparkSession)
    found = candidates(docs).checkpoint()
    words = dictionary(docs)
    learned = labelled_findings(found) if findings is None else findings
    # Copies of a document would fill the sample with the same few findings.
    learned = learned.groupBy("value", "name", "label").agg(F.min(F.struct("path", "before", "after")).alias("at")).select("value", "name", "label", "at.*")
    labels = [learned.where(F.col("label") == label).orderBy(F.xxhash64("value", "name"), "value", "name").limit(SAMPLE_FINDINGS) for label in (0.0, 1.0)]
    sample = labels[0].unionByName(labels[1])
    if findings is None:
        sample = sample.unionByName(example_findings(docs.sparkSession, words))
    sample = sample.checkpoint()
    columns, known = ("doc_id", "text_key", "place", "value", "score"), F.col("value").rlike(KNOWN_FORMS)
    if sample.select("label").distinct().count() < 2:
        return found.where(known).withColumn("score", F.lit(1.0)).select(*columns)
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=10, seed=11, featureSubsetStrategy="sqrt")
    model = forest.fit(gather.transform(with_features(sample, words)).select("features", "label"))
    judged = model.transform(gather.transform(with_features(found, words)))
    score = F.when(known, 1.0).otherwise(vector_to_array("probability")[1])
    return judged.withColumn("score", score).where(F.col("score") >= least).select(*columns)


def _places(value: Column) -> Column:
    """The pattern of the places where a secret is replaced."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    before = F.when(F.length(value) < _TELLING, r"""(?<=[=:>]\s{0,9}\\?["']?)""").when(F.length(value) < SHORTEST, r"(?<![\p{L}\p{N}])").otherwise("")
    return F.concat(before, quoted, F.when(F.length(value) < SHORTEST, r"(?![\p{L}\p{N}])").otherwise(""))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark`` in its text."""
    found = (secret_findings(docs).groupBy(F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_key"))
             .agg(F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("_found")))
    same = docs["doc_id"].eqNullSafe(found["_found_id"]) & (F.xxhash64(docs["text"]) == found["_found_key"])
    plain_mark = mark.replace("\\", r"\\").replace("$", r"\$")
    clean = F.when(found["_found"].isNull(), docs["text"]).otherwise(
        F.regexp_replace(docs["text"], F.array_join(F.transform(found["_found"], _places), "|"), F.lit(plain_mark)))
    return docs.join(found, same, "left").select(*[clean.alias("text") if c == "text" else docs[c] for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all stored documents: where they stand, a digest of each and its score."""
    found = secret_findings(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "place", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "score")
