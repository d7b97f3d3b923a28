"""Personal data in texts, by weak supervision and with SQL functions only.

Patterns find candidate spans. Those that pass their kind's check (digits,
ranges, check sum) are personal data by definition and always kept. The others
are judged: several labelers vote on each candidate from its form, from lists of
cue words and from the text around it, or abstain; expectation-maximisation over
the counts of vote patterns estimates how reliable each labeler is and how
likely each pattern is personal data; and a logistic span classifier trained on
that adds the candidates it accepts. Counts cover all documents; only the table
of vote patterns, whose size is fixed by the number of labelers, is collected.

Patterns match single characters repeatedly, never groups, so that very long
runs need no deep recursion: separators that join two digits or two name parts
are first replaced by ``JOINT``, one character for one.

Defined cases: a null text is empty and has no spans. Places count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

JOINT = "\x01"
LOCAL = rf"A-Za-z0-9._%+{JOINT}-"
NAME = "A-Za-z0-9-"

#: Patterns by kind, in the order in which spans with equal starts are listed.
#: The first four are checked further; "secret" spans are only ever judged.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[{NAME}]++{JOINT}[{NAME}{JOINT}]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"(?<![0-9])[0-9][0-9{JOINT}]++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![0-9A-Za-z])[0-9a-f]{32,}+(?![0-9A-Za-z])",
}
KINDS = list(PATTERNS)
BASE = KINDS[:4]

PERSONAL_CUES = ("mail", "contact", "write to", "phone", "tel", "call", "mobile", "fax", "card", "visa", "account", "address", "host",
                 "login", "password", "token", "secret", "key")
OTHER_CUES = ("isbn", "issn", "order", "invoice", "version", "figure", "table", "page", "item", "part", "sku", "$", "€", "£", "%")
LABELERS = ["checked", "cue_before", "other_before", "stands_alone", "varied", "usual_length"]
EM_ROUNDS, FIT_ROUNDS = 50, 400


def pieces(text: Column, pattern: str) -> Column:
    """What lies between matches (length, end, beginning) beside each match."""
    between = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(F.length(gap).alias("gap"), F.lower(F.right(gap, F.lit(24))).alias("before"), F.left(gap, F.lit(1)).alias("after")))
    return F.arrays_zip(between.alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))


def matches(documents: DataFrame) -> DataFrame:
    """All pattern matches: ``doc_id``, ``text_id``, ``kind``, ``start``, ``end``, ``value``, ``before``, ``after``."""
    text = F.translate("text", JOINT, "\x02")
    dotted = F.regexp_replace(text, rf"(?<=[{NAME}])\.(?=[{NAME}])", JOINT)
    joined = F.regexp_replace(text, r"(?<=[0-9])[ -](?=[0-9])", JOINT)
    sources = {"email": (F.contains("text", F.lit("@")), dotted), "ip": (F.col("digits"), text), "card": (F.col("digits"), joined),
               "phone": (F.col("digits") & F.contains("text", F.lit("+")), text), "secret": (F.col("digits"), text)}
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), F.when(sources[kind][0], pieces(sources[kind][1], PATTERNS[kind])).alias("pieces")) for kind in KINDS))
    rows = (documents.filter(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("text").alias("text_id"), "text", F.col("text").rlike("[0-9]").alias("digits"))
            .select("doc_id", "text_id", F.explode(found).alias("f")).filter(F.size("f.pieces") > 1)
            .select("doc_id", "text_id", "f.kind", "f.pieces").distinct())
    each = rows.select("doc_id", "text_id", "kind", F.posexplode("pieces").alias("place", "p")).select("*", "p.between.*", "p.value").drop("p")
    order = Window.partitionBy("doc_id", "text_id", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    placed = each.withColumn("end", end).withColumn("after", F.lead("after").over(order)).filter("value is not null")
    value = F.when(F.col("kind") == "email", F.replace("value", F.lit(JOINT), F.lit("."))).otherwise(F.replace("value", F.lit(JOINT), F.lit(" ")))
    return placed.select("doc_id", "text_id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", value.alias("value"), "before", "after")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figure = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, figure(i) * 2 - F.when(figure(i) > 4, 9).otherwise(0)).otherwise(figure(i))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + doubled(i))
    return total % 10 == 0


def checked(kind: Column, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.left(p, F.lit(3)).cast("int") <= 255)))
            .when(kind == "card", F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def votes(candidates: DataFrame) -> DataFrame:
    """Add a column per labeler: 1 personal, 0 not, -1 abstains."""
    ends_with = lambda cues: F.col("before").rlike("(?:" + "|".join(rf"\Q{cue}\E" for cue in cues) + r")[\s:=.\"'(#-]*$")
    digits = F.regexp_replace("value", "[^0-9]", "")
    variety = F.size(F.array_distinct(F.split(F.substring("value", 1, 64), "")))
    usual = {"ip": (7, 15), "card": (13, 19), "phone": (9, 15), "email": (0, 40), "secret": (12, 64)}
    fits = F.coalesce(*(F.when(F.col("kind") == kind, F.length(digits).between(*span)) for kind, span in usual.items()))
    alone = F.col("before").rlike(r"(?:^|[\s\"'(<:=,;])$") & F.col("after").rlike(r"^(?:$|[\s\"')>,;.!?])")
    return candidates.withColumns({
        "checked": F.when(F.col("kind") == "secret", -1).otherwise(F.col("base").cast("int")),
        "cue_before": F.when(ends_with(PERSONAL_CUES), 1).otherwise(-1),
        "other_before": F.when(ends_with(OTHER_CUES), 0).otherwise(-1),
        "stands_alone": alone.cast("int"),
        "varied": (variety >= 5).cast("int"),
        "usual_length": fits.cast("int"),
    })


def reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """Probability that each vote pattern is personal data, by
    expectation-maximisation over labelers that err independently."""
    if not patterns:
        return []
    size = len(patterns[0][0])
    right = [[0.8, 0.8] for _ in range(size)]  # chance of the true vote for other and for personal spans
    share, chance = 0.5, []
    for _ in range(EM_ROUNDS):
        chance = []
        for vote, _n in patterns:
            score = math.log(share / (1 - share))
            for v, (other, own) in zip(vote, right, strict=True):
                if v >= 0:
                    score += math.log(own / (1 - other)) if v else math.log((1 - own) / other)
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, score)))))
        total = sum(n for _, n in patterns)
        share = min(0.99, max(0.01, sum(n * p for (_, n), p in zip(patterns, chance, strict=True)) / total))
        for i in range(size):
            cast = [(v[i], n, p) for (v, n), p in zip(patterns, chance, strict=True) if v[i] >= 0]
            own, other = sum(n * p for _, n, p in cast), sum(n * (1 - p) for _, n, p in cast)
            right[i] = [(8 + sum(n * (1 - p) for v, n, p in cast if v == 0)) / (10 + other), (8 + sum(n * p for v, n, p in cast if v == 1)) / (10 + own)]
    return chance


def span_classifier(patterns: list[tuple[str, tuple[int, ...], int]]) -> dict[str, float]:
    """Logistic weights over kind and votes, fitted to the estimated labels."""
    chance = reliabilities([(vote, n) for _, vote, n in patterns])
    features = [[f"kind={kind}", *(f"{name}={v}" for name, v in zip(LABELERS, vote, strict=True))] for kind, vote, _ in patterns]
    weights = dict.fromkeys((f for own in features for f in own), 0.0)
    total = sum(n for _, _, n in patterns)
    for _ in range(FIT_ROUNDS):
        slope = dict.fromkeys(weights, 0.0)
        for own, (_, _, n), p in zip(features, patterns, chance, strict=True):
            guess = 1 / (1 + math.exp(-sum(weights[f] for f in own)))
            for f in own:
                slope[f] += n / total * (p - guess)
        weights = {f: w + 2 * slope[f] - 0.0005 * w for f, w in weights.items()}
    return weights


def personal_spans(documents: DataFrame) -> DataFrame:
    """One row per span: ``doc_id``, ``text_id``, ``kind``, ``start``, ``end``
    (exclusive), ``value`` and ``base`` (passed the check of its kind)."""
    candidates = stored(votes(matches(documents).withColumn("base", checked(F.col("kind"), F.col("value")))), "spans")
    long_enough = F.length(F.regexp_replace("value", "[^0-9a-zA-Z]", "")) >= 9
    open_cases = candidates.filter(F.col("base") | long_enough)
    counts = open_cases.groupBy("kind", *LABELERS).count().collect()
    weights = span_classifier([(row["kind"], tuple(row[name] for name in LABELERS), row["count"]) for row in counts])
    score = F.lit(0.0)
    for name in ["kind", *LABELERS]:
        for feature, weight in weights.items():
            if feature.startswith(f"{name}="):
                score += F.when(F.col(name).cast("string") == feature.partition("=")[2], weight).otherwise(0.0)
    return candidates.filter(F.col("base") | (long_enough & (score > 0))).select("doc_id", "text_id", "kind", "start", "end", "value", "base")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_document(spans: DataFrame) -> DataFrame:
    """The spans of each text as an array in page order."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "base")
    return spans.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans and counts of every document, base kinds counted one by one."""
    found = by_document(personal_spans(documents))
    base = F.filter("spans", lambda s: s["base"])
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id")).join(found, ["doc_id", "text_id"], "left")
    rows = rows.withColumn("spans", F.coalesce("spans", F.expr("array()").cast(found.schema["spans"].dataType)))
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def masked(documents: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets.

    Of spans that overlap, the first to start is named and all are covered.
    """
    found = by_document(personal_spans(documents))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def cover(done: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    covered = F.aggregate("_spans", start, cover, lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), F.col("spans").alias("_spans"))
    rows = documents.join(found, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id")), "left")
    return rows.withColumn("text", F.when(F.size("_spans") > 0, covered).otherwise(F.col("text"))).select(documents.columns)
