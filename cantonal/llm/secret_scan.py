"""Find secrets in texts by regular expressions behind a trigram index.

For each rule, the trigrams that every match must hold are derived from its regular expression, as
alternatives of which one must be there whole. The documents are indexed by those trigrams; the
postings of an alternative are intersected, and only documents left for some alternative are
searched with the rule itself. A rule without mandatory trigrams (a run of hex digits, say) has no
such filter and is searched for in all texts. The filter never changes the result.

Everything runs as Spark expressions. A span is ``kind:start:end`` in characters, the end exclusive;
matches of one rule don't overlap. Rules with ``least`` drop matches whose value is shorter, after
matching, so a dropped match still hides what it covers.

Rows: a null text is an empty one. Repeated rows each give a row. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.operators.fence import projection_fence
from cantonal.session import table


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    #: The group that holds the secret's value, and its least length.
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Between the lines of a key file, whose breaks may be spelled out as in source code.
_GAP = r"""(?:\\[nr]|[\s\\"'>,])"""
#: A key file from its first line to its last. Without the last line, it ends with its encoded lines: long ones, each
#: perhaps followed by a shorter one that closes the key, and others that hold nothing else.
_KEY_FILE = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_GAP}*+(?:Proc-Type|DEK-Info): [A-Z0-9,-]++)*+"
    rf"(?:{_GAP}++(?:[A-Za-z0-9+/=]{{16,}}+(?:{_GAP}++[A-Za-z0-9+/=]{{1,15}}+(?![A-Za-z0-9+/=]))?+"
    r"|[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\n|\Z))))*+)"
)
#: Formats of well-known services and key files.
FORMAT_RULES = (
    Rule("private_key", _KEY_FILE),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES


def mandatory_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which every match holds whole; None if there are none.

    Each way through the expression is a list of literal stretches. Whatever may vary ends a stretch,
    except optional single characters and small sets, which are spelled out.
    """
    from re import _constants as op
    from re import _parser as parser

    gap = "\0"

    def ways(items: Iterable) -> list[str]:
        out = [""]
        for code, value in items:
            if code is op.LITERAL:
                part = [chr(value).lower()]
            elif code is op.SUBPATTERN:
                part = ways(value[3])
            elif code is op.BRANCH:
                part = [w for branch in value[1] for w in ways(branch)]
            elif code is op.IN and len(value) <= 5 and all(c is op.LITERAL for c, _ in value):
                part = [chr(c).lower() for _, c in value]
            elif code in (op.MAX_REPEAT, op.MIN_REPEAT):
                least, most, inner = value
                inner_ways = ways(inner)
                short = all(len(w) == 1 and w != gap for w in inner_ways)
                if (least, most) == (0, 1) and short and len(inner_ways) == 1:
                    part = ["", *inner_ways]
                elif least and short:
                    part = [w + gap for w in inner_ways] if len(inner_ways) == 1 else [gap]
                else:
                    part = [gap]
            elif code is op.AT:
                continue
            else:
                part = [gap]
            out = list(dict.fromkeys(a + b for a, b in product(out, part)))
        return out

    found = []
    for way in ways(parser.parse(pattern)):
        pieces = way.split(gap)
        found.append(frozenset(p[i : i + 3] for p in pieces for i in range(len(p) - 2)))
    return None if not all(found) else list(dict.fromkeys(found))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame | None, list[str]]:
    """``(doc_id, kinds)`` of documents that may match indexed rules, and the kinds that can't be indexed."""
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    clauses = [
        (kind, number, trigram, len(needed))
        for kind, alternatives in queries.items()
        for number, needed in enumerate(alternatives or ())
        for trigram in sorted(needed)
    ]
    unindexed = [kind for kind, alternatives in queries.items() if alternatives is None]
    if not clauses:
        return None, unindexed
    trigrams = F.array(*[F.lit(t) for t in sorted({c[2] for c in clauses})])
    folded = projection_fence(docs.select("doc_id", F.lower("text").alias("folded")))
    postings = folded.select(
        "doc_id", F.explode(F.filter(trigrams, lambda t: F.contains(F.col("folded"), t))).alias("trigram")
    )
    # One row per rule, alternative and trigram: bounded by the rules, not by the data.
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, alternative int, trigram string, needed int")
    held = postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "alternative", "needed")
    whole = held.agg(F.count(F.lit(1)).alias("n")).where("n >= needed")
    return whole.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")), unindexed


def _spans(rule: Rule, number: int) -> Column:
    """Spans of a rule from the texts between and inside its matches, in order."""
    text = F.col("text")
    between = F.split(text, rule.pattern, -1)
    inside = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else inside
    lengths = F.transform(
        F.arrays_zip(F.slice(between, 1, F.size(inside)).alias("b"), inside.alias("i"), values.alias("v")),
        lambda m: F.struct(
            F.length(m["b"]).alias("skip"), F.length(m["i"]).alias("take"), (F.length(m["v"]) >= rule.least).alias("keep")
        ),
    )
    none = F.array().cast("array<struct<start:int,number:int,end:int,keep:boolean>>")

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["skip"]
        end = start + m["take"]
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), m["keep"].alias("keep"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.aggregate(lengths, start, add, lambda total: total["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.filter(placed, lambda s: s["keep"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs (doc_id, text)`` with ``found``: all spans as ``(start, number, end)``.

    ``number`` is the rule's place in ``rules``; spans are ordered by start, then by that place.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*keep).alias("_kept"))
    listed, unindexed = candidates(rows, rules)
    if listed is not None:
        rows = rows.join(listed.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    parts = [
        _spans(r, i) if r.kind in unindexed else F.when(F.array_contains("kinds", r.kind), _spans(r, i))
        for i, r in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start:int,number:int,end:int,keep:boolean>>")
    found = F.array_sort(F.concat(*[F.coalesce(p, none) for p in parts]))
    return projection_fence(rows.select("_kept", found.alias("found"))).select("_kept.*", "found")


def redacted(text: Column, found: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The text with the kind of secret in place of each span; of overlapping spans the first counts."""
    kinds = F.array(*[F.lit(f"[{r.kind}]") for r in rules])

    def cut(so_far: Column, s: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        done = F.struct(s["end"].alias("at"), F.concat(so_far["text"], before, kinds[s["number"]]).alias("text"))
        longer = F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), so_far["text"].alias("text"))
        return F.when(s["start"] >= so_far["at"], done).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda total: F.concat(total["text"], F.substring(text, total["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, cut, rest)).otherwise(text)


def span_list(found: Column, rules: Sequence[Rule]) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["number"]], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, and all spans."""
    found = find_secrets(table(spark, root, "documents"))
    base = F.filter("found", lambda s: s["number"] < len(BASE_RULES))
    numbers = F.transform("found", lambda s: s["number"])
    counts = [
        F.size(F.filter(numbers, lambda n: n == F.lit(i))).cast("bigint").alias(f"n_{r.kind}")
        for i, r in enumerate(BASE_RULES)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(base, RULES), 256).alias("base_sha256"),
        span_list(F.col("found"), RULES).alias("spans"),
    )
