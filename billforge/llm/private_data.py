"""Personal data and secrets in texts, with column functions only.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
checked by rule.  Identifiers such as passwords and access keys have no sure
form.  For these, labelers vote on each candidate: known forms, a word list,
what stands before it, and its mix of signs.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is and so how
likely each pattern is private.  These likelihoods train a naive Bayes
classifier on votes and shape, which decides on the candidates.

A span is a struct (start, rank, kind, end) in characters, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.llm.components import kept

# Possessive repeats never go back, which keeps the search linear; a search may
# begin inside a word only where the last match ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

KINDS = ("email", "ip", "card", "phone", "secret")
KNOWN_FORMS = r"^(AKIA[A-Z0-9]{16}|gh[pousr][A-Za-z0-9]{20,}|[0-9a-f]{16,})$"
WORDS = r"(?i)\b(password|passwd|pwd|pass|token|secret|key|credential|auth)\b"
ASSIGNED = r"[=:] ?[\"']?$"
ROUNDS = 30


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """From the right, every second digit counts double, less 9 if over 9."""
    def value(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit < 5, digit * 2).otherwise(digit * 2 - 9)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def running(items: Column, first: Column, output: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a state: ``step`` takes state and item and gives the new
    state and an array of outputs (of type ``output``).  The result has the last ``state``
    and ``all`` outputs in order.

    Adding to an array copies it, so outputs are gathered in blocks of about the square
    root of their number, which keeps texts with very many matches fast."""
    def add(so_far: Column, item: Column) -> Column:
        state, out = step(so_far["state"], item)
        return F.struct(state.alias("state"), F.concat(so_far["all"], out).alias("all"))

    def add_block(so_far: Column, block: Column) -> Column:
        start = F.struct(so_far["state"].alias("state"), F.array().cast(f"array<{output}>").alias("all"))
        return F.aggregate(block, start, add, lambda x: F.struct(
            x["state"].alias("state"), F.concat(so_far["all"], F.array(x["all"])).alias("all")))

    def whole(items: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
        last = F.greatest(F.ceil(F.size(items) / width), F.lit(1)).cast("int") - 1
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * width + 1, width))
        start = F.struct(first.alias("state"), F.array().cast(f"array<array<{output}>>").alias("all"))
        return F.aggregate(blocks, start, add_block, lambda x: F.struct(x["state"].alias("state"), F.flatten(x["all"]).alias("all")))

    return F.transform(F.array(items), whole)[0]


def matches(text: Column, pattern: str) -> Column:
    """(start, end, match, before) of all matches: the pattern also splits the
    text, and the lengths of parts and matches add up to the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.split(text, pattern, -1)

    def add(so_far: Column, one: Column) -> tuple[Column, Column]:
        start = so_far + F.length(one["part"])
        end = start + F.length(one["match"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), one["match"].alias("match"), F.right(one["part"], F.lit(24)).alias("before")))

    both = F.zip_with(found, F.slice(parts, F.lit(1), F.size(found)), lambda m, p: F.struct(m.alias("match"), p.alias("part")))
    return running(both, F.lit(0), "struct<start:int,end:int,match:string,before:string>", add)["all"]


def as_spans(found: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def ruled_spans(text: Column) -> Column:
    """Spans of the four kinds with a rule; text must not be null."""
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    number = lambda m: F.length(digits(m["match"]))
    found = {
        "email": F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(none),
        "ip": F.filter(matches(text, IP), lambda m: m["match"].rlike(IP_PARTS)),
        "card": F.filter(F.filter(matches(text, CARD), lambda m: number(m).between(12, 19)), lambda m: passes_luhn(digits(m["match"]))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(matches(text, PHONE), lambda m: number(m).between(9, 15))).otherwise(none)}
    return F.concat(*[as_spans(spans, kind) for kind, spans in found.items()])


def votes(m: Column) -> list[Column]:
    share = F.length(digits(m["match"])) / F.length(m["match"])
    return [m["match"].rlike(KNOWN_FORMS), m["before"].rlike(WORDS), m["before"].rlike(ASSIGNED), share.between(0.2, 0.9)]


def signs(m: Column) -> Column:
    """Votes and shape of a candidate, as one short text of 0-9."""
    shape = [F.least(F.length(m["match"]) / 8, F.lit(5)), F.length(digits(m["match"])) * 4 / F.length(m["match"]),
             m["match"].rlike("[A-Z]"), m["match"].rlike("[g-z]")]
    return F.concat(*[x.cast("int").cast("string") for x in [*votes(m), *shape]])


def private_signs(texts: DataFrame, text: str) -> list[str]:
    """The signs that the classifier takes for private; at most a few thousand
    exist, so the model has a fixed bound."""
    counts = kept(texts.select(F.explode(F.transform(matches(F.col(text), IDENTIFIER), signs)).alias("signs"))
              .groupBy("signs").agg(F.count("*").cast("double").alias("n")))
    labelers = len(votes(F.struct(F.lit("").alias("match"), F.lit("").alias("before"))))
    vote = lambda signs, i: F.substring(signs, i + 1, 1) == "1"

    def likelihood(model: Column, signs: Column) -> Column:
        private, other = model["share"], 1 - model["share"]
        for i in range(labelers):
            private *= F.when(vote(signs, i), model["hits"][i]).otherwise(1 - model["hits"][i])
            other *= F.when(vote(signs, i), model["errors"][i]).otherwise(1 - model["errors"][i])
        return private / (private + other)

    def improve(model: Column, _: Column, rows: Column) -> Column:
        """One round: likelihoods by the model, then the model by these."""
        judged = F.transform(rows, lambda r: F.struct(r["signs"].alias("signs"), (r["n"] * likelihood(model, r["signs"])).alias("yes"), r["n"].alias("n")))
        total = lambda rows, value: F.aggregate(rows, F.lit(0.0), lambda so_far, r: so_far + value(r))
        rates = lambda rows, value: F.array(*[
            (total(rows, lambda r, i=i: F.when(vote(r["signs"], i), value(r)).otherwise(0.0)) + 1) / (total(rows, value) + 2)
            for i in range(labelers)])
        private, other = lambda r: r["yes"], lambda r: r["n"] - r["yes"]
        return F.transform(F.array(judged), lambda rows: F.struct(
            ((total(rows, private) + 1) / (total(rows, lambda r: r["n"]) + 2)).alias("share"),
            rates(rows, private).alias("hits"), rates(rows, other).alias("errors")))[0]

    start = F.struct(F.lit(0.5).alias("share"), F.array(*[F.lit(0.8)] * labelers).alias("hits"), F.array(*[F.lit(0.2)] * labelers).alias("errors"))
    rows = counts.agg(F.collect_list(F.struct("signs", "n")).alias("rows"))
    fitted = rows.select("rows", F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda m, i: improve(m, i, F.col("rows"))).alias("model"))
    judged = fitted.select("model", F.explode("rows").alias("r")).select("r.signs", "r.n", likelihood(F.col("model"), F.col("r.signs")).alias("p"))
    features = judged.select("*", F.posexplode(F.split("signs", "(?!^)")).alias("place", "value"))
    weights = features.groupBy("place", "value").agg(F.log((F.sum(F.col("n") * F.col("p")) + 0.5) / (F.sum(F.col("n") * (1 - F.col("p"))) + 0.5)).alias("weight"))
    prior = judged.agg(F.log((F.sum(F.col("n") * F.col("p")) + 0.5) / (F.sum(F.col("n") * (1 - F.col("p"))) + 0.5)).alias("weight")).first().weight or 0.0
    score = features.join(weights, ["place", "value"]).groupBy("signs").agg((F.sum(F.col("weight") - prior) + prior).alias("score"))
    return [row.signs for row in score.where("score > 0").collect()]


def find(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, sorted by start; a null text has none.

    The spans with a rule stay as they are; of the others, those that touch
    one of them are left out."""
    filled = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    private = F.array(*map(F.lit, private_signs(filled, "_text"))).cast("array<string>")
    secrets = F.filter(matches(F.col("_text"), IDENTIFIER), lambda m: F.array_contains(private, signs(m)))
    apart = lambda ruled: F.filter("_secrets", lambda s: ~F.exists(ruled, lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])))
    return (filled.withColumn("_ruled", ruled_spans(F.col("_text"))).withColumn("_secrets", as_spans(secrets, "secret"))
            .withColumn("spans", F.array_sort(F.concat("_ruled", apart(F.col("_ruled"))))).drop("_text", "_ruled", "_secrets"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first names the place, which reaches to the furthest end."""
    place = "struct<start:int,end:int,kind:string>"
    nothing = F.array().cast(f"array<{place}>")

    def join_up(last: Column, s: Column) -> tuple[Column, Column]:
        """Widen the last place by a span that begins in it, or end it there."""
        inside = s["start"] < last["end"]
        new = F.struct(F.when(inside, last["start"]).otherwise(s["start"]).alias("start"),
                       F.when(inside, F.greatest(last["end"], s["end"])).otherwise(s["end"]).alias("end"),
                       F.when(inside, last["kind"]).otherwise(s["kind"]).alias("kind"))
        return new, F.when(inside | last["kind"].isNull(), nothing).otherwise(F.array(last))

    before_all = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(None).cast("string").alias("kind"))
    joined = F.transform(F.array(running(spans, before_all, place, join_up)), lambda x: F.concat(x["all"], F.array(x["state"])))[0]
    places = F.when(F.size(spans) > 0, joined).otherwise(nothing)

    def rebuilt(places: Column) -> Column:
        begins = lambda i: F.coalesce(F.get(places, i - 1)["end"], F.lit(0))
        parts = F.transform(places, lambda p, i: F.concat(F.substring(text, begins(i) + 1, p["start"] - begins(i)), F.lit("["), F.upper(p["kind"]), F.lit("]")))
        return F.concat(F.array_join(parts, ""), F.substring(text, begins(F.size(places)) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.transform(F.array(places), rebuilt)[0]).otherwise(text)
