"""Personal data in texts: strict patterns plus candidates judged by boosted trees.

The strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find always counts. Wide patterns propose further spans, such
as credentials and numbers that miss a strict format. Those that a word before
them names, or whose grouping gives them away, count as well. Boosted trees judge
the others, each by what its check doesn't look at: trees that see only the format
learn from named secrets what secrets look like, and trees that see only the
context learn from well-formed data where numbers are personal. The score from which
they accept is calibrated on all spans.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.scratch import read, written

# Possessive repeats and a bound on where a match may begin keep the search linear
# on long runs; they find the same matches as the plain patterns.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BASE_KINDS = list(PATTERNS)
#: Phone and identity numbers that their grouping gives away.
_GROUPED = (
    r"(?:\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})"
    r"(?![0-9]|[.-][0-9])"
)
#: Wide patterns for further spans. A number ends where a grouped one follows.
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
    "number": rf"(?<![0-9+.])(?:{_GROUPED}|[(]?[0-9](?:(?!\x20{_GROUPED})[\x20().-]{{0,2}}[0-9]){{6,}}+)",
}
KINDS = [*BASE_KINDS, *PROPOSALS]
_PART = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
_NAMED_SECRET = r"(?i)(?:pass(?:word|wd)?|secret|token|key)[\x20:=\"']{1,5}$"
_NAMED_NUMBER = r"(?i)\b(?:tel(?:ephone)?|phone|mobile|fax|call|ssn|social security)(?:\x20(?:no|number))?[\x20.:#=\"']{1,5}$"
CONTEXT = 24
#: What the trees see of a secret, and what they see of a number.
FORMAT = ["size", "digits", "capitals", "smalls", "vowels", "marks", "changes"]
CONTEXT_FEATURES = ["known_word", "assigned", "quoted", "after_word"]
#: Spans that must be outnumbered before a score counts, so that a few can't decide it.
DOUBT = 4


def matches(texts: DataFrame) -> DataFrame:
    """All matches of all patterns in rows ``id, text``: ``id, kind, nth, gap, value, before``.

    ``gap`` is the number of code points since the match before of the same kind.
    """
    found = [
        F.struct(
            F.lit(i).alias("kind"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
            F.split("text", pattern, -1).alias("between"),
        )
        for i, pattern in enumerate((PATTERNS | PROPOSALS).values())
    ]
    rows = texts.where(F.col("text").rlike("[0-9@]|[A-Za-z_/+-]{16}")).select("id", F.explode(F.array(*found)).alias("m")).select("id", "m.*")
    earlier = F.concat(F.array(F.lit("")), F.col("found"))
    gaps = F.zip_with("between", earlier, lambda gap, last: F.struct(
        F.length(gap).alias("gap"), F.right(F.concat(last, gap), F.lit(CONTEXT)).alias("before")
    ))
    spans = F.zip_with("found", gaps, lambda value, g: F.struct(value.alias("value"), g["gap"].alias("gap"), g["before"].alias("before")))
    spans = rows.where(F.size("found") > 0).select("id", "kind", F.posexplode(spans).alias("nth", "s"))
    return spans.select("id", "kind", "nth", "s.*").where(F.col("value").isNotNull())


def _formed(kind: str, value: Column) -> Column:
    """Whether the format alone shows personal data."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return n.between(14, 19) & F.call_function("luhn_check", F.when(n.between(14, 19), digits).otherwise("0"))
    if kind == "phone":
        return n.between(10, 15)
    if kind == "secret":
        return value.rlike("^(?:AKIA|ASIA)[A-Z0-9]{16}$")
    if kind == "number":
        return value.rlike(f"^{_GROUPED}$")
    return F.lit(kind == "email")


def candidates(texts: DataFrame) -> DataFrame:
    """All spans of all kinds in rows ``id, text``, with their checks and features."""
    value, before = F.col("value"), F.col("before")
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    is_kind = lambda kind: F.col("kind") == KINDS.index(kind)
    formed = F.lit(False)
    for kind in KINDS:
        formed = F.when(is_kind(kind), _formed(kind, value)).otherwise(formed)
    named = is_kind("secret") & before.rlike(_NAMED_SECRET) | (
        is_kind("number") & count("[0-9]").between(7, 15) & before.rlike(_NAMED_NUMBER)
    )
    rows = matches(texts).select(
        "id", "kind", "nth", "gap", F.length("value").alias("length"), formed.alias("formed"), named.alias("named"),
        F.length("value").cast("double").alias("size"), count("[0-9]").alias("digits"), count("[A-Z]").alias("capitals"),
        count("[a-z]").alias("smalls"), count("[AEIOUaeiou]").alias("vowels"), count("[^A-Za-z0-9]").alias("marks"),
        count("[0-9][A-Za-z]|[A-Za-z][0-9]").alias("changes"),
        F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1)).alias("word"),
        before.rlike(r"[=:]\s?[\"']?$").cast("double").alias("assigned"),
        before.rlike("[\"']$").cast("double").alias("quoted"),
        before.rlike(r"\w\s$").cast("double").alias("after_word"),
    )
    so_far = Window.partitionBy("id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    return rows.withColumn("start", F.col("end") - F.col("length")).drop("nth", "gap", "length")


def with_known_words(spans: DataFrame) -> DataFrame:
    """``spans`` with ``known_word``: how often well-formed data follows the word before them.

    The share comes from the other half of the documents, so that no span speaks for itself.
    """
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    shares = spans.groupBy("word", (1 - half).alias("half")).agg(
        (F.count_if("formed") / (F.count("*") + DOUBT)).alias("known_word")
    )
    return spans.withColumn("half", half).join(shares, ["word", "half"], "left").fillna(0.0, ["known_word"]).drop("half")


def judged(spans: DataFrame, label: str, features: list[str], sample_rows: int, precision: float, seed: int) -> DataFrame:
    """The ``spans`` whose score shows that ``label`` is likely to be true of them.

    A score counts if most spans that have it carry the label, and the share
    ``precision`` of all that score as high or higher.

    The trees are fitted on at most ``sample_rows`` spans, drawn by a seeded hash in
    equal shares for both values of the label; the scores are then calibrated on
    all spans. Without both values no span is accepted.
    """
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    drawn = spans.withColumn("drawn", F.xxhash64(F.lit(seed), "id", "start", "kind"))
    parts = [drawn.where(F.col(label) == value).orderBy("drawn", "id", "start").limit(sample_rows // 2) for value in (True, False)]
    sample = written(parts[0].union(parts[1]).select(*features, F.col(label).cast("double").alias("label")), "sample")
    if sample.select("label").distinct().count() < 2:
        return spans.limit(0)
    trees = GBTClassifier(maxIter=8, maxDepth=3, minInstancesPerNode=20, seed=seed).fit(vectors.transform(sample))
    step = F.floor(vector_to_array("probability")[1] * 10)
    scored = trees.transform(vectors.transform(spans)).select(*spans.columns, step.alias("step"))
    steps = scored.groupBy("step").agg(F.count_if(label).alias("right"), F.count("*").alias("n"))
    above = Window.orderBy(F.desc("step"))
    sure = steps.select(
        "step", (F.sum("right").over(above) / (F.sum("n").over(above) + DOUBT)).alias("precision"), (F.col("right") / F.col("n")).alias("own")
    ).where((F.col("precision") >= precision) & (F.col("own") > 0.5))
    return scored.join(F.broadcast(sure), "step", "left_semi").select(*spans.columns)


def accepted(spans: DataFrame, sample_rows: int, precision: float, seed: int) -> DataFrame:
    """Rows ``id, kind, start, end`` of the proposals that pass a check or that the trees accept."""
    place = ["id", "kind", "start", "end"]
    secret, number = (F.col("kind") == KINDS.index(kind) for kind in PROPOSALS)
    like_secrets = judged(spans.where(secret), "named", FORMAT, sample_rows, precision, seed)
    # A named span may well be personal without a strict format: it is no counterexample.
    contexts = with_known_words(spans.where("formed or not named"))
    in_context = judged(contexts, "formed", CONTEXT_FEATURES, sample_rows, precision, seed).where(number)
    checked = spans.where("not base and (formed or named)").select(*place)
    return checked.union(like_secrets.select(*place)).union(in_context.select(*place)).distinct()


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    sample_rows: int = 20_000, precision: float = 0.9, seed: int = 1,
) -> DataFrame:
    """The personal data of every document.

    Returns ``id_col`` and ``found``, an array of ``start, kind, end, base``
    ordered by place: code points, end exclusive; ``base`` marks those of the
    strict patterns, which may overlap between kinds. Accepted proposals that
    overlap a strict span are part of it and left out. Null texts have none. Ids
    are unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    by_start = Window.partitionBy("id").orderBy("start", F.desc("base"), F.desc("end"), "kind")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    after = by_start.rowsBetween(1, Window.unboundedFollowing)
    spans = candidates(texts).withColumn("base", F.col("kind") < len(BASE_KINDS)).where("formed or not base")
    clear = (F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(F.col("base"), F.col("start"))).over(after), F.col("end")) >= F.col("end")
    )
    spans = written(spans.withColumn("clear", clear).where("base or clear").drop("clear"), "spans")
    more = accepted(spans, sample_rows, precision, seed).withColumn("base", F.lit(False))
    both = spans.where("base").select("id", "kind", "start", "end", "base").union(more)
    first = F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")
    chosen = both.withColumn("first", first).where("base or first")
    found = chosen.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "base"))).alias("found"))
    return texts.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found")
    )


def redacted(text: Column, found: Column) -> Column:
    """``text`` with each found span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(s: Column, x: Column) -> Column:
        gap = F.substring(text, s["at"] + 1, x["start"] - s["at"])
        out = F.when(x["start"] >= s["at"], F.concat(s["out"], gap, F.get(names, x["kind"]))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), out.alias("out"))

    return F.aggregate(found, state, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    found = personal_data(read(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
