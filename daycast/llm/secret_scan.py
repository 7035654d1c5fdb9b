"""Finding secrets in texts with a trigram index in front of the regular expressions.

Each rule's expression says which trigrams a matching text must hold. The index lists
the documents of each such trigram; a rule is tried only on documents that its lists
have in common. Rules without mandatory trigrams are tried on every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.trigram_queries import Clause, required_trigrams
from daycast.workspace import materialize, run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if the group ``value`` (0: all) has ``least`` characters."""

    kind: str
    pattern: str
    least: int
    value: int = 0
    any_case: bool = False


ASSIGN = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    least=8,
    value=2,
    any_case=True,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=16)
HEX = Rule("hex", r"[0-9a-f]+", least=32)
#: Publicly documented token formats.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", least=1)
HOSTED_GIT = Rule("hosted_git", r"gh[pousr]_[A-Za-z0-9]+", least=40)
CHAT_TOKEN = Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=15)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, HOSTED_GIT, CHAT_TOKEN)

_SPANS = "array<struct<start:int,rule:int,end:int>>"


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``doc_id``: which documents hold each of the ``trigrams`` in any case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams))
    return lowered.select("doc_id", F.explode(F.array_compact(held)).alias("trigram"))


def _allows(clauses: list[Clause], held: str) -> Column:
    """Whether the trigrams in column ``held`` satisfy all clauses."""
    out = F.lit(True)
    for clause in clauses:
        one = F.lit(False)
        for needed in sorted(map(sorted, clause)):
            one |= F.size(F.array_except(F.array(*map(F.lit, needed)), held)) == 0
        out &= one
    return out


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Matches from left to right as code-point spans, those that are long enough.

    ``\\G`` ties each match to the end of the last one with the text between in a group
    of its own, so positions are sums of lengths.
    """
    pattern = F.lit(f"(?s{'i' * rule.any_case})\\G(.*?)({rule.pattern})")
    skipped, found, value = (
        F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
        for group in (1, 2, 2 + rule.value)
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["skipped"]
        end = start + x["found"]
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        kept = F.when(x["value"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.cast(_SPANS).alias("spans"))

    matches = F.arrays_zip(skipped.alias("skipped"), found.alias("found"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(matches, start, add, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: ``kind``, ``start`` and ``end`` of each secret.

    Spans are code points with the end exclusive, ordered by start and then by rule. For
    each rule, matches are taken from left to right without overlap, and then those that
    are too short are dropped. Null and empty texts have an empty list. Every row stays as
    it is, with or without a ``doc_id``; an existing column ``secrets`` is replaced.
    """
    queries = [required_trigrams(rule.pattern) for rule in rules]
    trigrams = sorted({t for clauses in queries for clause in clauses for needed in clause for t in needed})
    tried = [number for number, clauses in enumerate(queries) if clauses]
    texts, may_match = docs.alias("texts"), {}
    if tried:
        held = trigram_index(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
        numbers = F.array(*(F.when(_allows(queries[n], "held"), F.lit(n)) for n in tried))
        candidates = held.select("doc_id", F.array_compact(numbers).alias("rules")).where(F.size("rules") > 0)
        candidates = materialize(candidates, f"{run_folder(docs.sparkSession, 'secrets')}/candidates").alias("candidates")
        same = F.col("texts.doc_id").eqNullSafe(F.col("candidates.doc_id"))
        texts = texts.join(candidates, same, "left")
        may_match = {n: F.array_contains("candidates.rules", n) for n in tried}
    text = F.col("texts.text")
    spans = [
        F.when(may_match.get(number, text.rlike(_long_enough(rule))), _spans(text, number, rule))
        for number, rule in enumerate(rules)
    ]
    none = F.array().cast(_SPANS)
    ordered = F.array_sort(F.flatten(F.array(*(F.coalesce(x, none) for x in spans))))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    secrets = F.transform(
        ordered, lambda x: F.struct(F.get(kinds, x["rule"]).alias("kind"), x["start"], x["end"])
    )
    rest = [F.col(f"texts.`{name}`") for name in docs.columns if name != "secrets"]
    return texts.select(*rest, secrets.alias("secrets"))


def _long_enough(rule: Rule) -> str:
    """For a single repeated class, a quick test for a match of the least length; else the rule itself."""
    one_class = rule.pattern.startswith("[") and rule.pattern.endswith("]+") and rule.pattern.count("]") == 1
    pattern = f"{rule.pattern[:-1]}{{{rule.least}}}" if one_class else rule.pattern
    return f"(?i){pattern}" if rule.any_case else pattern


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in the place of each secret that ``find_secrets`` listed, and drop the list.

    Secrets that overlap or touch share one mark. Texts without secrets stay as they are, nulls included.
    """

    def cut(state: Column, x: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        new = (x["start"] > state["at"]) | (F.length(state["out"]) == 0)
        out = F.concat(state["out"], before, F.when(new, F.lit(mark)).otherwise(F.lit("")))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    text = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("secrets")
